WITH RECURSIVE history AS ({{customers/weekly_states}}), states AS (
    SELECT range::INT AS idle_weeks FROM range(9)
), moves AS (
    SELECT least(idle_before, 8) AS origin, least(idle, 8) AS target, count(*) AS seen
    FROM history
    WHERE idle_before IS NOT NULL
    GROUP BY ALL
), chances AS (
    SELECT o.idle_weeks AS origin, t.idle_weeks AS target,
           coalesce(coalesce(seen, 0) / sum(seen) OVER (PARTITION BY o.idle_weeks),
                    (o.idle_weeks = t.idle_weeks)::DOUBLE) AS chance
    FROM states o JOIN states t ON true LEFT JOIN moves ON origin = o.idle_weeks AND target = t.idle_weeks
), projection AS (
    SELECT 0 AS weeks_ahead, idle_weeks,
           (SELECT count(*) FROM history WHERE week_no = last_no AND least(idle, 8) = idle_weeks)::DOUBLE
               AS expected_customers
    FROM states
    UNION ALL
    SELECT weeks_ahead + 1, target, sum(expected_customers * chance)
    FROM projection JOIN chances ON origin = idle_weeks
    WHERE weeks_ahead < 13
    GROUP BY ALL
)
SELECT * FROM projection
