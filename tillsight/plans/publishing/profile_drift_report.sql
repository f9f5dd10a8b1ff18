-- uses: snapshot_sequence
WITH labelled AS (
    SELECT project_id, widget_id, published_at, attribute, coalesce(label, '') AS label, count(*) AS n
    FROM published_profiles
    UNPIVOT INCLUDE NULLS (label FOR attribute IN (
        spend_band, frequency_band, range_band, recency_band, season_band, growth_band, loyalty_tier,
        trait_segment, age_band, income_band, micro_segment))
    GROUP BY 1, 2, 3, 4, 5
), sides AS (
    SELECT project_id, widget_id, published_at, attribute, label, 0 AS earlier, n AS later
    FROM labelled JOIN snapshot_sequence USING (project_id, widget_id, published_at)
    WHERE snapshot_no > 1
    UNION ALL
    SELECT project_id, widget_id, next_at, attribute, label, n, 0
    FROM labelled JOIN snapshot_sequence USING (project_id, widget_id, published_at)
    WHERE next_at IS NOT NULL
), shifts AS (
    SELECT project_id, widget_id, published_at, attribute, label,
           (sum(later) * sum(sum(earlier)) OVER w - sum(earlier) * sum(sum(later)) OVER w)
               / (sum(sum(earlier)) OVER w * sum(sum(later)) OVER w) AS gain
    FROM sides
    GROUP BY project_id, widget_id, published_at, attribute, label
    WINDOW w AS (PARTITION BY project_id, widget_id, published_at, attribute)
)
SELECT project_id, widget_id, published_at, attribute,
       sum(abs(gain)) / 2 AS drift,
       first(label ORDER BY gain DESC, label) AS top_gainer,
       max(gain) AS top_gain
FROM shifts
GROUP BY ALL
