-- uses: fact_review
WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_key AS buyer, b.customer_key AS other
    FROM fact_review a JOIN fact_review b ON a.review_id = b.review_id AND a.customer_key <> b.customer_key
), reachable AS (
    SELECT buyer, other FROM links
    UNION
    SELECT reachable.buyer, links.other FROM reachable JOIN links ON reachable.other = links.buyer
)
SELECT buyer AS customer_unique_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
