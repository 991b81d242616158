-- The column "path" with one layer of encoding taken off its printable characters.
array_to_string(list_transform(
    regexp_extract_all(path, '(?s)%[2-6][0-9A-Fa-f]|%7[0-9A-Ea-e]|.'),
    lambda token: CASE WHEN token = '+' THEN ' '
                       WHEN length(token) = 3 THEN chr(('0x' || token[2:])::INTEGER)
                       ELSE token END), '')
