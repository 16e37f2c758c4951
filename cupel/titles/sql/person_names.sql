-- Each person's smallest known name.
SELECT nconst, min(primary_name) AS name FROM name_basics WHERE primary_name <> '\N' GROUP BY nconst
