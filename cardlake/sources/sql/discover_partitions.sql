WITH dates AS (
    SELECT DISTINCT [year_text, month_text, day_text] AS parts FROM lake_rows
), escaped AS (
    SELECT [array_to_string([CASE WHEN regexp_matches(letter, '[\x01-\x1F"#%''*/:=?\\\x7F{\[\]^]')
                                  THEN printf('%%%02X', ord(letter)) ELSE letter END
                             FOR letter IN regexp_extract_all(part, '(?s).')], '')
            FOR part IN parts] AS names
    FROM dates
)
SELECT DISTINCT array_to_string(
           [level || CASE WHEN names[place] <> '' AND strlen(level || names[place]) <= 255
                          THEN names[place] ELSE '__HIVE_DEFAULT_PARTITION__' END
            FOR level, place IN ['p_Year=', 'p_Month=', 'p_Day=']], '/') AS "partition"
FROM escaped
