"""I/O for source tables, INSERT scripts, committed versions and temporary storage."""
