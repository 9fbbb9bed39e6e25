WITH stretches AS (
    SELECT DISTINCT category_path[1:depth] AS path
    FROM (
        SELECT category_path, generate_subscripts(category_path, 1) AS depth
        FROM catalog_feed
        WHERE list_count(category_path) = len(category_path)
    )
), nodes AS (
    SELECT path, row_number() OVER (ORDER BY path) AS id FROM stretches
)
SELECT node.id AS category_id, node.path[-1] AS category_name,
    parent.id AS parent_category_id, node.path AS category_path
FROM nodes node LEFT JOIN nodes parent ON parent.path = array_pop_back(node.path)
