-- Every time text in the inputs that is exactly dd-MM-yyyy HH:mm:ss, with its timestamp.
SELECT text, try_strptime(text, '%d-%m-%Y %H:%M:%S') AS ts
FROM (SELECT DISTINCT text FROM time_texts)
WHERE strftime(ts, '%d-%m-%Y %H:%M:%S') = text AND year(ts) BETWEEN 1 AND 9999
