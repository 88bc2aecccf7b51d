WITH ranked AS (SELECT amount, count(*) OVER (ORDER BY amount) AS reached, count(*) OVER () AS total FROM ledger),
cuts AS (SELECT min(amount) AS cut FROM ranked JOIN range(1, 10) t(tenth) ON reached * 10 >= total * tenth
    GROUP BY tenth),
history AS (SELECT (SELECT count(*) FROM cuts WHERE cut < amount) AS band FROM ledger),
streamed AS (
    SELECT date_trunc('week', arrived)::DATE AS week_start, (SELECT count(*) FROM cuts WHERE cut < amount) AS band
    FROM stream_deduplicate JOIN arrivals USING (seq)
), cells AS (
    SELECT week_start, band::INT AS band, (SELECT count(*) FROM history h WHERE h.band = b.band) AS history_rows,
        (SELECT count(*) FROM streamed s WHERE s.band = b.band AND s.week_start = w.week_start) AS stream_rows
    FROM (SELECT DISTINCT week_start FROM streamed) w, range(10) b(band) WHERE EXISTS (SELECT 1 FROM ledger)
), shares AS (
    SELECT *, (history_rows + 0.5) / (sum(history_rows) OVER (PARTITION BY week_start) + 5) AS p,
        (stream_rows + 0.5) / (sum(stream_rows) OVER (PARTITION BY week_start) + 5) AS q
    FROM cells
)
SELECT * EXCLUDE (p, q), (q - p) * ln(q / p) AS psi_term FROM shares
