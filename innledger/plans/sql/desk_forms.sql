-- Each desk request once, with its payload as a form if that is a JSON object.
SELECT *, if(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT', TRY_CAST(payload AS JSON), NULL) AS form
FROM desk_calls
