-- uses: printed_figures
SELECT set_id, report_id, lob, lobdesc, measure, measure_pos,
       max(cell) FILTER (expyr = 2017) AS y2017, max(cell) FILTER (expyr = 2018) AS y2018,
       max(cell) FILTER (expyr = 2019) AS y2019, max(cell) FILTER (expyr = 2020) AS y2020,
       max(cell) FILTER (expyr = 2021) AS y2021, max(cell) FILTER (expyr = 2022) AS y2022,
       max(cell) FILTER (expyr = 2023) AS y2023, max(cell) FILTER (expyr = 2024) AS y2024,
       max(cell) FILTER (expyr = 2025) AS y2025
FROM (
    SELECT *, unnest(['Earned Premium', 'Incurred Claims', 'Loss Ratio']) AS measure,
           unnest([1, 2, 3]) AS measure_pos, unnest([earned_premium, incurred_claims, loss_ratio]) AS cell
    FROM printed_figures
)
GROUP BY ALL
