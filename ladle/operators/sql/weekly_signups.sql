-- weekly signups: what the ladle job of the same name returns,
-- stated in DuckDB SQL over the source tables registered as views.
SELECT registration_date - CAST(date_diff('day', DATE '2021-01-01', registration_date) % 7 AS INTEGER)
         AS start_of_week,
       COUNT(*) AS signups
FROM runners GROUP BY 1
