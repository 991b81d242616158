-- The instant that timestamp_text names: its clock reading minus its offset.
CASE WHEN regexp_full_match(
         timestamp_text,
         '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
     ) AND NOT starts_with(timestamp_text, '0000')
     THEN try_cast(regexp_replace(timestamp_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - to_minutes(
         CASE WHEN ends_with(timestamp_text, 'Z') THEN 0
              ELSE if(timestamp_text[-6] = '-', -1, 1)
                   * (try_cast(timestamp_text[-5:-4] AS INTEGER) * 60 + try_cast(timestamp_text[-2:] AS INTEGER))
         END)
END
