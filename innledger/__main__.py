from innledger.cli import main

main()
