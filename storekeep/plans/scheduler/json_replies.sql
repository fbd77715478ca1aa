-- The answered replies whose body is one JSON object, with that body as "doc".
SELECT * FROM (
    SELECT *, (CASE WHEN json_valid(body) THEN body END)::JSON AS doc FROM scheduler_replies WHERE http_status = 200
) WHERE json_type(doc) = 'OBJECT'
