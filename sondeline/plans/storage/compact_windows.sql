SELECT *, count(*) OVER same_key AS stored_rows, count(DISTINCT finite_windows) OVER same_key AS versions
FROM finite_windows
WINDOW same_key AS (PARTITION BY window_start, sensor_id)
QUALIFY row_number() OVER (
    same_key ORDER BY malfunction_count DESC, warning_count DESC, avg_temp DESC NULLS LAST,
        avg_humidity DESC NULLS LAST, avg_co2 DESC NULLS LAST, avg_battery DESC NULLS LAST, window_end DESC
) = 1
