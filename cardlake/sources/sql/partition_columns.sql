-- A folder's name, with its level, has at most 255 bytes.
SELECT row_id,
       CASE WHEN strlen('p_Year=' || year_text) <= 255 THEN nullif(year_text, '') END AS "p_Year",
       CASE WHEN strlen('p_Month=' || month_text) <= 255 THEN nullif(month_text, '') END AS "p_Month",
       CASE WHEN strlen('p_Day=' || day_text) <= 255 THEN nullif(day_text, '') END AS "p_Day"
FROM card_transactions
