WITH changes AS (
    SELECT DISTINCT * FROM bulk_changes
    WHERE _id IS NOT NULL AND bulk_action IN ('index', 'create', 'update', 'delete')
), turns AS (
    SELECT *, coalesce(
        last_value(if(bulk_action = 'update', NULL, bulk_action != 'delete') IGNORE NULLS) OVER (
            PARTITION BY _id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        _id IN (SELECT _id FROM target_docs)) AS was_present
    FROM changes
), effective AS (
    SELECT seq::HUGEINT AS seq, bulk_action, _id,
           id, provider_id, title, description, updated_at, meta, bus, tech_histo
    FROM turns
    WHERE bulk_action = 'index' OR was_present = (bulk_action != 'create')
    UNION ALL
    SELECT -1e30::HUGEINT, 'index', * FROM target_docs
), since_last_whole AS (
    SELECT * FROM effective
    QUALIFY seq >= max(seq) FILTER (bulk_action != 'update') OVER (PARTITION BY _id)
), final AS (
    SELECT _id,
           arg_max(id, seq) AS id,
           arg_max(provider_id, seq) AS provider_id,
           arg_max(title, seq) AS title,
           arg_max(description, seq) AS description,
           arg_max(updated_at, seq) AS updated_at,
           CASE WHEN count(meta) > 0 THEN
               {'rank': arg_max(meta.rank, seq), 'tag': arg_max(meta.tag, seq)} END AS meta,
           arg_max(bus, seq) AS bus,
           arg_max(tech_histo, seq) AS tech_histo
    FROM since_last_whole
    WHERE bulk_action != 'delete'
    GROUP BY _id
)
SELECT * FROM final
