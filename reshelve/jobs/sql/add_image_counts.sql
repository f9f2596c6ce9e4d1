WITH both_sides AS (
    SELECT *, true AS is_migrated FROM sale_docs
    UNION ALL
    SELECT *, false FROM target_docs ANTI JOIN sale_docs USING (_id)
)
SELECT * EXCLUDE (is_migrated) REPLACE ([
    CASE WHEN u IS NOT NULL THEN struct_insert(u,
        nr_of_images := if(is_migrated, coalesce(len(u.locales[1].images), 0), NULL)::INT) END
    FOR u IN bus] AS bus)
FROM both_sides
