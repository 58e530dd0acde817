"""Expected results of the deterministic jobs, stated as DuckDB SQL.

Each constant states what one job returns, over views named after the source
tables (``reviews_raw``, ``products_raw``, ...). The tests run the job in
Spark and the statement in DuckDB and compare the rows. The statements share
common table expressions that restate the silver, product and base rules.

DuckDB's ``lower`` maps U+0130 to a plain 'i' while Spark follows the Unicode
special casing ('i' plus U+0307), so the statements spell that letter out
before lowering.
"""

from __future__ import annotations

# Pinned instant of the future-timestamp rule, as in the jobs.
AS_OF_LITERAL = "TIMESTAMP '2023-10-01 00:00:00'"

# Epoch seconds of 1990-01-01 and 2026-01-01 UTC: the kept year range.
FIRST_SECOND = 631152000
END_SECOND = 1767225600


def _lower(expr: str) -> str:
    return f"lower(replace({expr}, 'İ', 'i̇'))"


# Cleaned reviews with event time and calendar (silver steps 1 to 3) and
# the validation tag (step 4).
CLEANED_REVIEWS_CTE = f"""
cleaned AS (
    SELECT rating,
           coalesce(trim(title, ' '), '[no title]') AS title,
           trim(text, ' ') AS text,
           coalesce(images, CAST([] AS VARCHAR[])) AS images,
           trim(asin, ' ') AS asin,
           trim(parent_asin, ' ') AS parent_asin,
           trim(user_id, ' ') AS user_id,
           "timestamp",
           verified_purchase,
           coalesce(helpful_vote, 0) AS helpful_vote,
           "timestamp" // 1000 AS secs
    FROM reviews_raw
    WHERE rating IS NOT NULL
      AND text IS NOT NULL AND trim(text, ' ') <> ''
      AND asin IS NOT NULL AND trim(asin, ' ') <> ''
      AND user_id IS NOT NULL AND trim(user_id, ' ') <> ''
),
timed AS (
    SELECT * EXCLUDE (secs), make_timestamp(secs * 1000000) AS review_time
    FROM cleaned
    WHERE secs >= {FIRST_SECOND} AND secs < {END_SECOND}
),
tagged AS (
    SELECT *,
           CAST(day(review_time) AS INTEGER) AS day,
           strftime(review_time, '%Y-%m-%d') AS date_str,
           CAST(year(review_time) AS INTEGER) AS year,
           CAST(month(review_time) AS INTEGER) AS month,
           CASE WHEN review_time > {AS_OF_LITERAL} THEN 'Future Timestamp'
                WHEN length(asin) <> 10 THEN 'Invalid ASIN Length'
                WHEN helpful_vote < 0 THEN 'Negative Helpful Vote'
                WHEN rating < 1 OR rating > 5 OR isnan(rating) THEN 'Invalid Rating'
           END AS validation_error
    FROM timed
)"""

# Valid rows before deduplication, then silver (step 5).
SILVER_CTE = CLEANED_REVIEWS_CTE + f""",
valid AS (
    SELECT * EXCLUDE (validation_error) FROM tagged WHERE validation_error IS NULL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, asin
        ORDER BY review_time DESC, "timestamp" DESC, rating DESC, helpful_vote DESC, text DESC,
                 title DESC NULLS LAST, images DESC NULLS LAST, parent_asin DESC NULLS LAST,
                 verified_purchase DESC NULLS LAST) AS rn
    FROM valid
),
silver AS (
    SELECT rating, {_lower('title')} AS title_processed, {_lower('text')} AS text_processed,
           images, asin, parent_asin, user_id, verified_purchase, helpful_vote, review_time,
           year, month, day, date_str
    FROM ranked WHERE rn = 1
)"""

# Clean products: one row per trimmed key with the smallest attributes.
PRODUCTS_CTE = """
listings AS (
    SELECT trim(parent_asin, ' ') AS parent_asin,
           coalesce(trim(title, ' '), '[Unknown Parent Title]') AS parent_title,
           coalesce(trim(main_category, ' '), '[Unknown Main Category]') AS main_category,
           coalesce(trim(categories[-1], ' '), '[Unknown Parent Category]') AS parent_category
    FROM products_raw
    WHERE parent_asin IS NOT NULL AND trim(parent_asin, ' ') <> ''
),
products AS (
    SELECT parent_asin, parent_title, main_category, parent_category FROM (
        SELECT *, row_number() OVER (PARTITION BY parent_asin
                                     ORDER BY parent_title, main_category, parent_category) AS rn
        FROM listings
    ) WHERE rn = 1
)"""

BASE_CTE = SILVER_CTE + "," + PRODUCTS_CTE + """,
base AS (
    SELECT s.parent_asin, s.asin, s.user_id, s.review_time, s.year, s.month, s.date_str,
           s.rating, s.helpful_vote, s.verified_purchase, s.text_processed,
           coalesce(p.parent_title, '[Unknown Parent Title]') AS parent_title,
           coalesce(p.main_category, '[Unknown Main Category]') AS main_category,
           coalesce(p.parent_category, '[Unknown Parent Category]') AS parent_category,
           s.images
    FROM silver s LEFT JOIN products p ON s.parent_asin = p.parent_asin
)"""

CORE_MEASURES = """count(*) AS total_reviews,
           avg(rating) AS avg_rating,
           CAST(sum(helpful_vote) AS BIGINT) AS total_helpful_votes,
           CAST(count_if(coalesce(verified_purchase, false)) AS BIGINT) AS total_verified_reviews"""

RATING_DISTRIBUTION = """MAP {
               CAST(1.0 AS FLOAT): CAST(count_if(rating = 1.0) AS BIGINT),
               CAST(2.0 AS FLOAT): CAST(count_if(rating = 2.0) AS BIGINT),
               CAST(3.0 AS FLOAT): CAST(count_if(rating = 3.0) AS BIGINT),
               CAST(4.0 AS FLOAT): CAST(count_if(rating = 4.0) AS BIGINT),
               CAST(5.0 AS FLOAT): CAST(count_if(rating = 5.0) AS BIGINT)} AS rating_distribution"""

SILVER_REVIEWS_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"

QUARANTINED_REVIEWS_SQL = f"""WITH {CLEANED_REVIEWS_CTE}
SELECT rating, title, text, images, asin, parent_asin, user_id, "timestamp", verified_purchase,
       helpful_vote, review_time, day, date_str, year, month, validation_error
FROM tagged WHERE validation_error IS NOT NULL"""

VALIDATION_ERROR_COUNTS_SQL = f"""WITH {CLEANED_REVIEWS_CTE}
SELECT year, month, validation_error, count(*) AS review_count
FROM tagged WHERE validation_error IS NOT NULL
GROUP BY year, month, validation_error"""

DUPLICATE_REVIEW_GROUPS_SQL = f"""WITH {SILVER_CTE}
SELECT user_id, asin, count(*) AS review_count, count(DISTINCT review_time) AS distinct_times,
       max(review_time) AS kept_review_time
FROM valid GROUP BY user_id, asin HAVING count(*) >= 2"""

PRODUCTS_DIM_SQL = f"""WITH {SILVER_CTE}
SELECT asin, parent_asin, min(review_time) AS first_review_time, max(review_time) AS last_review_time,
       avg(rating) AS avg_rating, count(*) AS total_reviews,
       CAST(sum(helpful_vote) AS BIGINT) AS total_helpful_votes_received
FROM silver GROUP BY asin, parent_asin"""

USERS_DIM_SQL = f"""WITH {SILVER_CTE}
SELECT user_id, min(review_time) AS first_review_time, max(review_time) AS last_review_time,
       count(*) AS total_reviews_written, avg(rating) AS avg_rating_given,
       CAST(sum(helpful_vote) AS BIGINT) AS total_helpful_votes_on_written_reviews
FROM silver GROUP BY user_id"""

RAW_TO_PRODUCT_MONTHLY_SQL = f"""WITH {SILVER_CTE}
SELECT year, month, parent_asin, asin, {CORE_MEASURES}
FROM silver GROUP BY year, month, parent_asin, asin"""

CLEAN_PRODUCTS_SQL = f"WITH {PRODUCTS_CTE} SELECT * FROM products"

ITEM_METADATA_CTE = """
items AS (
    SELECT coalesce(trim(main_category, ' '), '[Unknown Main Category]') AS main_category,
           trim(parent_asin, ' ') AS parent_asin,
           CASE WHEN categories IS NULL THEN NULL
                ELSE array_to_string(list_filter(categories, lambda x: x IS NOT NULL), ' > ') END AS cat_path
    FROM products_raw
    WHERE parent_asin IS NOT NULL AND trim(parent_asin, ' ') <> ''
)"""

ITEM_METADATA_SQL = f"WITH {ITEM_METADATA_CTE} SELECT * FROM items"

DUPLICATE_PRODUCT_KEYS_SQL = """
SELECT trim(parent_asin, ' ') AS parent_asin, count(*) AS listing_count,
       count(DISTINCT title) AS distinct_titles,
       CAST(count_if(parent_asin <> trim(parent_asin, ' ')) AS BIGINT) AS padded_keys
FROM products_raw
WHERE parent_asin IS NOT NULL AND trim(parent_asin, ' ') <> ''
GROUP BY trim(parent_asin, ' ') HAVING count(*) >= 2"""

CATEGORY_PRODUCT_COUNTS_SQL = f"""WITH {ITEM_METADATA_CTE}
SELECT main_category, count(DISTINCT parent_asin) AS product_count
FROM items GROUP BY main_category HAVING count(DISTINCT parent_asin) > 50
ORDER BY product_count DESC, main_category ASC"""

CATEGORY_PATH_COUNTS_SQL = f"""WITH {ITEM_METADATA_CTE}
SELECT main_category, cat_path, count(*) AS path_count
FROM items GROUP BY main_category, cat_path HAVING count(*) > 1
ORDER BY main_category ASC, path_count DESC, cat_path ASC NULLS LAST"""

UNMATCHED_PARENT_REVIEWS_SQL = f"""WITH {SILVER_CTE}, {PRODUCTS_CTE}
SELECT parent_asin, count(*) AS review_count, count(DISTINCT asin) AS num_variants
FROM silver s
WHERE s.parent_asin IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.parent_asin = s.parent_asin)
GROUP BY parent_asin"""

PRODUCTS_WITHOUT_REVIEWS_SQL = f"""WITH {SILVER_CTE}, {PRODUCTS_CTE}
SELECT parent_asin, parent_title, main_category FROM products p
WHERE NOT EXISTS (SELECT 1 FROM silver s WHERE s.parent_asin = p.parent_asin)"""

REVIEWS_BASE_SQL = f"WITH {BASE_CTE} SELECT * FROM base"

PRODUCT_MONTHLY_SUMMARY_SQL = f"""WITH {BASE_CTE}
SELECT month, parent_asin, asin, {CORE_MEASURES}, year
FROM base GROUP BY year, month, parent_asin, asin"""

PARENT_PRODUCT_SUMMARY_SQL = f"""WITH {BASE_CTE}
SELECT parent_asin, parent_title, main_category, parent_category,
       min(review_time) AS first_review_time, max(review_time) AS last_review_time,
       count(DISTINCT asin) AS num_variants, {CORE_MEASURES}, {RATING_DISTRIBUTION}
FROM base GROUP BY parent_asin, parent_title, main_category, parent_category"""

PRODUCT_OVERALL_SUMMARY_SQL = f"""WITH {BASE_CTE}
SELECT parent_asin, asin, parent_title, parent_category,
       min(review_time) AS first_review_time, max(review_time) AS last_review_time,
       {CORE_MEASURES}, {RATING_DISTRIBUTION}, substring(parent_asin, 1, 1) AS first_letter_parent_asin
FROM base GROUP BY parent_asin, asin, parent_title, parent_category"""

REVIEW_STATS_MONTHLY_SQL = f"""WITH {BASE_CTE}
SELECT year, month, count(*) AS total_reviews, avg(rating) AS avg_rating,
       CAST(sum(helpful_vote) AS BIGINT) AS total_helpful_votes
FROM base GROUP BY year, month"""

CATEGORY_MONTHLY_SUMMARY_SQL = f"""WITH {BASE_CTE}
SELECT year, month, main_category, {CORE_MEASURES}
FROM base GROUP BY year, month, main_category"""

VERIFIED_SHARE_BY_CATEGORY_SQL = f"""WITH {BASE_CTE}
SELECT year, month, main_category, count(*) AS total_reviews,
       count(*) FILTER (WHERE verified_purchase) AS verified_reviews,
       count(*) FILTER (WHERE verified_purchase) / count(*) AS verified_share
FROM base GROUP BY year, month, main_category"""

RECONCILE_COUNTS_SQL = f"""WITH {BASE_CTE},
parents AS (SELECT DISTINCT parent_asin FROM base),
months AS (SELECT DISTINCT year, month FROM base),
pairs AS (
    SELECT 'parents' AS "check",
           (SELECT count(DISTINCT parent_asin) + max(CASE WHEN parent_asin IS NULL THEN 1 ELSE 0 END) FROM base)
               AS left_count,
           (SELECT count(*) FROM parents) AS right_count
    UNION ALL
    SELECT 'months', (SELECT count(*) FROM months), (SELECT count(*) FROM months)
    UNION ALL
    SELECT 'rows', (SELECT count(*) FROM silver), (SELECT count(*) FROM base)
)
SELECT "check", CAST(left_count AS BIGINT) AS left_count, CAST(right_count AS BIGINT) AS right_count,
       left_count = right_count AS ok
FROM pairs"""

MONTH_PARTITION_COUNT_SQL = f"WITH {BASE_CTE} SELECT count(*) AS record_count FROM base WHERE month = 6"

PRODUCT_REVIEW_COUNT_SQL = f"WITH {BASE_CTE} SELECT count(*) AS record_count FROM base WHERE asin = 'B0C7R9K2QX'"

COUNT_REVIEWS_IN_YEARS_SQL = f"""WITH {BASE_CTE}
SELECT count(*) AS record_count FROM base WHERE year BETWEEN 2023 AND 2023"""

PREVIEW_ROWS_SQL = f"""WITH {BASE_CTE}
SELECT parent_asin, asin, user_id, review_time, rating FROM base
ORDER BY review_time DESC, user_id ASC, asin ASC LIMIT 20"""

TOP_PARENTS_PER_CATEGORY_SQL = f"""WITH {BASE_CTE},
parents AS (
    SELECT parent_asin, parent_title, main_category, count(*) AS total_reviews, avg(rating) AS avg_rating
    FROM base GROUP BY parent_asin, parent_title, main_category, parent_category
),
ordered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY main_category
                                 ORDER BY total_reviews DESC, parent_asin ASC NULLS LAST) AS INTEGER) AS rank
    FROM parents
)
SELECT main_category, rank, parent_asin, parent_title, total_reviews, avg_rating
FROM ordered WHERE rank <= 10"""

PREPARE_EXPORT_ROWS_SQL = f"""WITH {BASE_CTE}
SELECT parent_asin, asin, parent_title, parent_category,
       min(review_time) AS first_review_time, max(review_time) AS last_review_time,
       {CORE_MEASURES},
       '{{"1.0":' || count_if(rating = 1.0) || ',"2.0":' || count_if(rating = 2.0) ||
       ',"3.0":' || count_if(rating = 3.0) || ',"4.0":' || count_if(rating = 4.0) ||
       ',"5.0":' || count_if(rating = 5.0) || '}}' AS rating_distribution
FROM base GROUP BY parent_asin, asin, parent_title, parent_category"""

# Landed lines of the review and catalogue feeds, one row per line.
LANDED_REVIEW_LINES_SQL = "SELECT line FROM review_lines"
LANDED_PRODUCT_LINES_SQL = "SELECT line FROM product_lines"

# Rule-based sample: listed years and ratings, eligible non-NULL parents.
SAMPLE_CTE = BASE_CTE + """,
recent AS (
    SELECT * FROM base WHERE year IN (2022, 2023) AND rating IN (1.0, 2.0, 4.0, 5.0)
),
eligible AS (
    SELECT parent_asin, count(*) AS review_count FROM recent GROUP BY parent_asin HAVING count(*) >= 20
),
sample AS (
    SELECT r.* FROM recent r WHERE r.parent_asin IN (SELECT parent_asin FROM eligible WHERE parent_asin IS NOT NULL)
)"""

# Tokens, normalised tokens, lemmas and terms of every sample row.
TERMS_CTE = SAMPLE_CTE + r""",
lemma_map AS (
    SELECT map_from_entries(list(struct_pack(k := form, v := lemma))) AS m FROM lemma_forms
),
stop_list AS (
    SELECT list(lower(word)) AS words FROM stop_words
),
tokenized AS (
    SELECT user_id, asin, regexp_extract_all(text_processed, '[^ \t\n\r\f\v]+') AS tokens FROM sample
),
normalized AS (
    SELECT user_id, asin,
           list_filter(list_transform(tokens, lambda t: regexp_replace(lower(t), '[^a-z0-9_]', '', 'g')),
                       lambda t: t <> '') AS tokens
    FROM tokenized
),
lemmatized AS (
    SELECT user_id, asin, list_transform(tokens, lambda t: coalesce(lemma_map.m[t], t)) AS tokens
    FROM normalized, lemma_map
),
termed AS (
    SELECT user_id, asin, list_filter(tokens, lambda t: NOT list_contains(stop_list.words, lower(t))) AS terms
    FROM lemmatized, stop_list
),
weight_map AS (
    SELECT map_from_entries(list(struct_pack(k := term, v := weight))) AS m FROM sentiment_terms
),
scored AS (
    SELECT user_id, asin, terms,
           1.0 / (1.0 + exp(-coalesce(list_sum(list_transform(terms, lambda t: coalesce(weight_map.m[t], 0.0))), 0.0)))
               AS positive_probability
    FROM termed, weight_map
),
labelled AS (
    SELECT user_id, asin, terms, positive_probability, 1.0 - positive_probability AS negative_probability,
           CASE WHEN positive_probability >= 0.6 THEN 'positive'
                WHEN 1.0 - positive_probability >= 0.6 THEN 'negative' ELSE 'neutral' END AS sentiment_label,
           CASE WHEN positive_probability >= 0.6 THEN positive_probability
                WHEN 1.0 - positive_probability >= 0.6 THEN 1.0 - positive_probability ELSE 0.0 END
               AS sentiment_score
    FROM scored
),
enriched_rows AS (
    SELECT s.*, l.sentiment_label, l.sentiment_score
    FROM sample s JOIN labelled l USING (user_id, asin)
    WHERE len(l.terms) > 0
)"""

ELIGIBLE_PARENTS_SQL = f"WITH {SAMPLE_CTE} SELECT parent_asin, review_count FROM eligible"

PURPOSEFUL_SAMPLE_SQL = f"WITH {SAMPLE_CTE} SELECT * FROM sample"

ASSESS_SAMPLE_SIZE_SQL = f"""WITH {SAMPLE_CTE},
n AS (SELECT count(*) AS sample_count FROM sample)
SELECT sample_count, sample_count * 100.0 / 2000000 AS percent_of_target,
       CASE WHEN sample_count < 1500000 THEN 'too small' WHEN sample_count > 2500000 THEN 'too large'
            ELSE 'within' END AS verdict,
       sample_count = 0 AS is_empty, sample_count < 1000 AS under_minimum
FROM n"""

TOKENIZE_REVIEW_TEXT_SQL = f"WITH {TERMS_CTE} SELECT user_id, asin, tokens FROM tokenized"

NORMALIZE_REVIEW_TOKENS_SQL = f"WITH {TERMS_CTE} SELECT user_id, asin, tokens FROM normalized"

LEMMATIZE_REVIEW_TOKENS_SQL = f"WITH {TERMS_CTE} SELECT user_id, asin, tokens FROM lemmatized"

REMOVE_REVIEW_STOP_WORDS_SQL = f"WITH {TERMS_CTE} SELECT user_id, asin, terms FROM termed"

REVIEW_TERMS_SQL = f"WITH {TERMS_CTE} SELECT user_id, asin, terms FROM termed WHERE len(terms) > 0"

VOCABULARY_CTE = TERMS_CTE + """,
docs AS (SELECT user_id, asin, terms FROM termed WHERE len(terms) > 0),
occurrences AS (SELECT unnest(terms) AS term FROM docs),
doc_terms AS (SELECT unnest(list_distinct(terms)) AS term FROM docs),
term_counts AS (
    SELECT o.term, o.term_count, d.doc_count
    FROM (SELECT term, count(*) AS term_count FROM occurrences GROUP BY term) o
    JOIN (SELECT term, count(*) AS doc_count FROM doc_terms GROUP BY term) d USING (term)
),
vocabulary AS (
    SELECT term, CAST(row_number() OVER (ORDER BY term_count DESC, term ASC) - 1 AS INTEGER) AS term_index,
           term_count, doc_count
    FROM term_counts WHERE doc_count >= 5
    ORDER BY term_count DESC, term ASC LIMIT 10000
)"""

BUILD_TERM_VOCABULARY_SQL = f"WITH {VOCABULARY_CTE} SELECT * FROM vocabulary"

TERM_COUNT_VECTORS_SQL = f"""WITH {VOCABULARY_CTE},
doc_occurrences AS (SELECT user_id, asin, unnest(terms) AS term FROM docs)
SELECT user_id, asin, v.term_index, term, count(*) AS term_count
FROM doc_occurrences JOIN vocabulary v USING (term)
GROUP BY user_id, asin, v.term_index, term"""

SCORE_SENTIMENT_TERMS_SQL = f"""WITH {TERMS_CTE}
SELECT user_id, asin, positive_probability, negative_probability FROM labelled"""

LABEL_SENTIMENT_SQL = f"""WITH {TERMS_CTE}
SELECT user_id, asin, sentiment_label, sentiment_score FROM labelled"""

SENTIMENT_BY_PARENT_SQL = f"""WITH {TERMS_CTE}
SELECT parent_asin, sentiment_label, count(*) AS review_count, avg(rating) AS avg_rating,
       avg(sentiment_score) AS avg_sentiment_score
FROM enriched_rows GROUP BY parent_asin, sentiment_label"""

SENTIMENT_RATING_CROSSTAB_SQL = f"""WITH {TERMS_CTE}
SELECT rating, sentiment_label, count(*) AS review_count FROM enriched_rows GROUP BY rating, sentiment_label"""

MONTHLY_SENTIMENT_SUMMARY_SQL = f"""WITH {TERMS_CTE}
SELECT month, sentiment_label, count(*) AS review_count, year
FROM enriched_rows GROUP BY year, month, sentiment_label"""

TOPIC_KEYWORDS_SQL = """
WITH ranked AS (
    SELECT topic, term, row_number() OVER (PARTITION BY topic ORDER BY weight DESC, term ASC) AS rn
    FROM topic_terms
)
SELECT CAST(topic AS INTEGER) AS topic, string_agg(term, ', ' ORDER BY rn) AS topic_keywords
FROM ranked WHERE rn <= 7 GROUP BY topic"""

DOMINANT_TOPIC_INDEX_SQL = """
WITH parts AS (
    SELECT vec_id, e.value, e.pos
    FROM embeddings, LATERAL (SELECT unnest(embedding) AS value, generate_subscripts(embedding, 1) AS pos) e
),
best AS (
    SELECT vec_id, arg_min(pos, (CASE WHEN isnan(value) THEN 0 ELSE 1 END, -value, pos)) AS pos
    FROM parts WHERE value IS NOT NULL GROUP BY vec_id
)
SELECT e.vec_id, CAST(coalesce(b.pos - 1, -1) AS INTEGER) AS dominant_topic
FROM embeddings e LEFT JOIN best b USING (vec_id)"""

RATING_TREND_BY_PARENT_SQL = f"""WITH {BASE_CTE},
monthly AS (
    SELECT parent_asin, year, month, count(*) AS review_count, avg(rating) AS avg_rating
    FROM base GROUP BY parent_asin, year, month
)
SELECT *, avg_rating - previous_avg_rating AS rating_change FROM (
    SELECT *, lag(avg_rating) OVER (PARTITION BY parent_asin ORDER BY year, month) AS previous_avg_rating
    FROM monthly
)"""

REVIEWER_COHORTS_SQL = f"""WITH {SILVER_CTE},
user_months AS (SELECT DISTINCT user_id, year, month, year * 12 + month - 1 AS idx FROM silver),
with_cohort AS (SELECT *, min(idx) OVER (PARTITION BY user_id) AS cohort FROM user_months)
SELECT CAST(floor(cohort / 12) AS INTEGER) AS cohort_year, CAST(cohort % 12 + 1 AS INTEGER) AS cohort_month,
       year, month, CAST(idx - cohort AS INTEGER) AS months_since_first, count(*) AS active_reviewers
FROM with_cohort GROUP BY cohort, year, month, idx"""

# First review of each reviewer and parent, and the parent after it.
PRODUCTS_REVIEWED_NEXT_SQL = f"""WITH {BASE_CTE},
firsts AS (SELECT user_id, parent_asin, min(review_time) AS first_time FROM base WHERE parent_asin IS NOT NULL GROUP BY ALL),
steps AS (SELECT parent_asin, lead(parent_asin) OVER (PARTITION BY user_id ORDER BY first_time, parent_asin) AS next_parent_asin FROM firsts),
counts AS (
    SELECT parent_asin, next_parent_asin, count(*) AS reviewer_count, sum(count(*)) OVER (PARTITION BY parent_asin) AS went_on
    FROM steps WHERE next_parent_asin IS NOT NULL GROUP BY parent_asin, next_parent_asin
),
best_steps AS (SELECT *, row_number() OVER (PARTITION BY parent_asin ORDER BY reviewer_count DESC, next_parent_asin) AS rank FROM counts)
SELECT b.parent_asin, rank, next_parent_asin, parent_title AS next_parent_title, reviewer_count, reviewer_count / went_on AS next_share
FROM best_steps b JOIN (SELECT parent_asin, min(parent_title) AS parent_title FROM base GROUP BY ALL) t ON t.parent_asin = next_parent_asin
WHERE rank <= 10"""

COMPLAINT_TERMS_BY_CATEGORY_SQL = f"""WITH {TERMS_CTE},
docs AS (SELECT main_category, rating <= 2 AS unhappy, rating >= 4 AS happy, list_distinct(terms) AS terms
         FROM termed JOIN sample USING (user_id, asin) WHERE len(terms) > 0),
totals AS (SELECT main_category, count(*) FILTER (unhappy) AS all_unhappy, count(*) FILTER (happy) AS all_happy FROM docs GROUP BY ALL),
found AS (SELECT main_category, unhappy, happy, unnest(terms) AS term FROM docs)
SELECT main_category, term, count(*) FILTER (unhappy) AS negative_reviews, count(*) FILTER (happy) AS positive_reviews,
       count(*) FILTER (unhappy) / nullif(any_value(all_unhappy), 0) AS negative_share,
       count(*) FILTER (happy) / nullif(any_value(all_happy), 0) AS positive_share
FROM found JOIN totals USING (main_category) GROUP BY main_category, term HAVING count(*) >= 5"""

CATEGORY_TREE_SUMMARY_SQL = f"""WITH {SILVER_CTE},
paths AS (
    SELECT trim(parent_asin, ' ') AS parent_asin, list_filter(categories, lambda x: x IS NOT NULL) AS path
    FROM products_raw WHERE trim(parent_asin, ' ') <> ''
),
nodes AS (
    SELECT DISTINCT parent_asin, level, array_to_string(path[1:level], ' > ') AS node_path
    FROM (SELECT *, unnest(range(1, len(path) + 1)) AS level FROM paths)
),
reviews AS (SELECT parent_asin, count(*) AS n, sum(CAST(rating AS DOUBLE)) AS stars FROM silver GROUP BY ALL)
SELECT level, node_path, count(*) AS num_products, coalesce(sum(n), 0) AS total_reviews, sum(stars) / sum(n) AS avg_rating
FROM nodes LEFT JOIN reviews USING (parent_asin) GROUP BY level, node_path"""
