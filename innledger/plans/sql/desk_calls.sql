-- Each desk request once.
SELECT DISTINCT * FROM desk_request
