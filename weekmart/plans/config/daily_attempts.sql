-- Attempts of the run date's week, by the day on which they were made.

CREATE TABLE IF NOT EXISTS daily_attempts (
    attempt_date  STRING,
    weekday_index INT,
    in_week       BOOLEAN,
    attempts      BIGINT,
    report_date   DATE
)
USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
PARTITIONED BY (report_date)
LOCATION :root '/daily_attempts';

IF EXISTS (SELECT 1 FROM raw_stats WHERE upload_period = :week_start AND created_at IS NOT NULL) THEN
    -- Without a PARTITION clause, the date's old rows go only once its new rows are complete.
    INSERT OVERWRITE daily_attempts
    SELECT CAST(day AS STRING), weekday(day), day BETWEEN :week_start AND :week_end, count(*), :ds
    FROM (
        SELECT CAST(created_at AS DATE) AS day
        FROM raw_stats
        WHERE upload_period = :week_start AND created_at IS NOT NULL
    )
    GROUP BY day;
ELSE
    INSERT OVERWRITE daily_attempts PARTITION (report_date = :ds) SELECT NULL, NULL, NULL, NULL WHERE false;
END IF;

-- A catalog that lasts for one application only has to be told about earlier dates.
REPAIR TABLE daily_attempts;
