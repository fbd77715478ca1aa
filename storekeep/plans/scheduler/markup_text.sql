-- The plain text of the enclosing query's "markup". It knows numeric entities and the commonest named ones.
SELECT trim(regexp_replace(coalesce(array_to_string(list_transform(
    regexp_extract_all(regexp_replace(markup, '</?[A-Za-z][^>]*>', '', 'g'), '&#?\w+;|[^&]+|&'),
    lambda piece: CASE
        WHEN regexp_full_match(piece, '&#\d+;') THEN chr(piece[3:-2]::INT)
        WHEN regexp_full_match(piece, '(?i)&#x[0-9a-f]+;') THEN chr(('0x' || piece[4:-2])::INT)
        ELSE coalesce(
            MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': '''', '&nbsp;': ' '}[piece], piece)
    END), ''), ''), '[\t-\r\x{85}\pZ]+', ' ', 'g'))
