SELECT * FROM {{alt_events}}
