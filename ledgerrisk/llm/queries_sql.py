"""DuckDB statements of what the text queries return, where SQL can say it. The tests compare them."""

_TERMS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_TERMS_SQL} AS terms FROM documents),
items AS (SELECT item_id, {_TERMS_SQL} AS terms, least(len(terms), 13) AS size FROM benchmark),
item_places AS (SELECT *, unnest(range(1, len(terms) - size + 2)) AS place FROM items WHERE size > 0),
windows AS (SELECT item_id, size, terms[place : place + size - 1] AS phrase FROM item_places),
sizes AS (SELECT DISTINCT size FROM windows),
doc_places AS (SELECT *, unnest(range(1, len(terms) - size + 2)) AS place FROM docs, sizes),
runs AS (SELECT doc, place, terms[place : place + size - 1] AS phrase FROM doc_places),
hits AS (SELECT doc, item_id, unnest(range(place, place + size)) AS word FROM runs JOIN windows USING (phrase)),
found AS (
    SELECT doc, count(DISTINCT word) AS words, count(DISTINCT item_id) AS items,
           array_to_string(list_sort(list(DISTINCT CAST(item_id AS VARCHAR))), ',') AS listed
    FROM hits GROUP BY doc)
SELECT doc_id, len(terms) AS n_words, coalesce(words, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN found USING (doc)"""

HARD_NEGATIVES = """
WITH pool AS (
    SELECT vec_id, label, [CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS is_alike,
           CAST(list_inner_product(anchor.vector::DOUBLE[], other.vector::DOUBLE[]) AS BIGINT) AS score
    FROM pool AS anchor JOIN pool AS other ON anchor.vec_id != other.vec_id
    WHERE anchor.vec_id % 100 = 0),
positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scores WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, positive_id,
       CAST(row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scores USING (anchor_id)
WHERE NOT is_alike AND 80 * positive_score <= 100 * score AND score <= positive_score
QUALIFY rank <= 5"""
