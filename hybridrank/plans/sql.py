"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement runs over the raw tables registered as views ``animes``,
``profiles`` and ``reviews``.  The statements are written for clarity, by
brute force where that is simplest (all pairs of titles, full sorts); the
tests run them with DuckDB and compare their rows with the Spark jobs.
"""

from __future__ import annotations

# Spark's built-in English stop list (StopWordsRemover, 181 words), in its own order.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers "
    "herself it its itself they them their theirs themselves what which who whom this that these those am is are "
    "was were be been being have has had having do does did doing a an the and but if or because as until while "
    "of at by for with about against between into through during before after above below to from up down in out "
    "on off over under again further then once here there when where why how all any both each few more most "
    "other some such no nor not only own same so than too very s t can will just don should now i'll you'll "
    "he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've "
    "we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't "
    "shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's what's when's "
    "where's who's why's would"
).split()


def _sql_list(words: list[str]) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


STOPS = _sql_list(ENGLISH_STOP_WORDS)

# Current tables: the latest fetch of each key, cleaned as the loaders do.
CURRENT_TABLES = r"""
latest_animes AS (
  SELECT * FROM animes QUALIFY row_number() OVER (PARTITION BY uid ORDER BY crawled_at DESC) = 1),
items AS (
  SELECT uid AS item_id, title, synopsis AS text,
         coalesce(list_filter(string_split(regexp_replace(genre, '[\[\]'']', '', 'g'), ', '), lambda x: x <> ''),
                  []::VARCHAR[]) AS tags
  FROM latest_animes),
latest_profiles AS (
  SELECT * FROM profiles QUALIFY row_number() OVER (PARTITION BY profile ORDER BY crawled_at DESC) = 1),
users AS (
  SELECT profile AS user_id,
         coalesce(list_filter(string_split(regexp_replace(favorites_anime, '[\[\]'']', '', 'g'), ', '), lambda x: x <> ''),
                  []::VARCHAR[]) AS favorites
  FROM latest_profiles),
latest_reviews AS (
  SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY uid ORDER BY crawled_at DESC) = 1),
ratings AS (
  SELECT uid AS review_id, profile AS user_id, anime_uid AS item_id,
         CASE WHEN isnan(score) THEN NULL ELSE score END AS rating,
         coalesce((CASE WHEN isnan(score) THEN NULL ELSE score END) >= 7, false) AS liked
  FROM latest_reviews),
best_pairs AS (
  SELECT user_id, item_id, max(rating) AS rating, max(rating) >= 7 AS liked, count(*) AS reviews
  FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
  GROUP BY user_id, item_id)
"""

# Seeded 80/20 split and the bias model fitted on its training part.
BIAS_MODEL = r"""
usable AS (SELECT review_id, user_id, item_id, rating FROM ratings
           WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL),
split_ranked AS (
  SELECT *, row_number() OVER (ORDER BY md5(CAST(review_id AS VARCHAR) || ':42')) AS h_rank,
         count(*) OVER () AS n FROM usable),
split AS (
  SELECT review_id, user_id, item_id, rating,
         CASE WHEN h_rank <= (2 * n + 9) // 10 THEN 'test' ELSE 'train' END AS split FROM split_ranked),
train AS (SELECT * FROM split WHERE split = 'train'),
g AS (SELECT avg(rating) AS mean, count(*) AS n FROM train),
bi AS (SELECT item_id, sum(rating - (SELECT mean FROM g)) / (count(*) + 10) AS b_i, count(*) AS n_i
       FROM train GROUP BY item_id),
bu AS (SELECT t.user_id, sum(t.rating - (SELECT mean FROM g) - bi.b_i) / (count(*) + 10) AS b_u, count(*) AS n_u
       FROM train t JOIN bi USING (item_id) GROUP BY t.user_id),
scale AS (SELECT min(rating) AS lo, max(rating) AS hi FROM ratings)
"""

PREDICT = (
    "greatest((SELECT lo FROM scale), least((SELECT hi FROM scale), "
    "(SELECT mean FROM g) + coalesce(bu.b_u, 0) + coalesce(bi.b_i, 0)))"
)

# Text stage: tokens, terms, TF-IDF weights and every positive cosine pair.
TEXT_STAGE = r"""
tok AS (
  SELECT item_id, list_filter(
           list_transform(regexp_extract_all(coalesce(text, ''), '[\p{L}\p{N}]+(?:[-./''][\p{L}\p{N}]+)*'),
                          lambda t: regexp_replace(t, '(?i)(?:''(?:s|re|ve|ll|d|m)|n''t)$', '')),
           lambda t: regexp_full_match(t, '[\p{L}\p{N}]+') AND NOT list_contains(__STOPS__, lower(t))) AS toks
  FROM items),
cleaned AS (SELECT item_id, array_to_string(toks, ' ') AS cleaned FROM tok),
terms AS (
  SELECT item_id, unnest(list_filter(string_split(lower(cleaned), ' '),
                                     lambda t: length(t) >= 2 AND NOT list_contains(__STOPS__, t))) AS term
  FROM cleaned),
counts AS (SELECT item_id, term, count(*) AS c FROM terms GROUP BY item_id, term),
dfs AS (SELECT term, count(*) AS df,
               ln((1.0 + (SELECT count(*) FROM items)) / (1.0 + count(*))) + 1 AS idf
        FROM counts GROUP BY term),
raw_w AS (SELECT item_id, term, c * idf AS raw FROM counts JOIN dfs USING (term)),
weights AS (SELECT item_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY item_id)) AS weight FROM raw_w),
pairs AS (
  SELECT a.item_id AS seed_id, b.item_id, sum(a.weight * b.weight) AS similarity
  FROM weights a JOIN weights b USING (term) WHERE a.item_id <> b.item_id GROUP BY a.item_id, b.item_id),
stand_in AS (SELECT item_id, coalesce(list_min(tags), '') AS cluster FROM items),
all_pairs AS (
  SELECT s.item_id AS seed_id, i.item_id, coalesce(p.similarity, 0.0) AS similarity
  FROM items s JOIN items i ON s.item_id <> i.item_id
  LEFT JOIN pairs p ON p.seed_id = s.item_id AND p.item_id = i.item_id),
similar_all AS (
  SELECT * FROM (
    SELECT seed_id, CAST(row_number() OVER (PARTITION BY seed_id ORDER BY round(similarity, 9) DESC, item_id) AS INT)
           AS rank, item_id, similarity FROM all_pairs) WHERE rank <= 100),
similar_in_cluster AS (
  SELECT * FROM (
    SELECT a.seed_id, CAST(row_number() OVER (PARTITION BY a.seed_id ORDER BY round(a.similarity, 9) DESC, a.item_id)
           AS INT) AS rank, a.item_id, a.similarity
    FROM all_pairs a JOIN stand_in cs ON cs.item_id = a.seed_id JOIN stand_in ci ON ci.item_id = a.item_id
    WHERE cs.cluster = ci.cluster) WHERE rank <= 100)
""".replace("__STOPS__", STOPS)


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip().rstrip(",") for p in parts) + "\n"


LOAD_ITEMS = _with(CURRENT_TABLES) + "SELECT item_id, title, text, tags FROM items"
LOAD_USERS = _with(CURRENT_TABLES) + "SELECT user_id, favorites FROM users"
LOAD_RATINGS = _with(CURRENT_TABLES) + "SELECT review_id, user_id, item_id, rating, liked FROM ratings"
BEST_RATING_PER_PAIR = _with(CURRENT_TABLES) + "SELECT * FROM best_pairs"

ITEM_RATING_SUMMARY = _with(CURRENT_TABLES) + """
SELECT r.item_id, i.title, count(*) AS reviews, count(r.rating) AS ratings, avg(r.rating) AS mean_rating,
       sum(CASE WHEN r.liked THEN 1 ELSE 0 END) / count(*) AS liked_share, count(DISTINCT r.user_id) AS reviewers
FROM ratings r LEFT JOIN items i USING (item_id) WHERE r.item_id IS NOT NULL GROUP BY r.item_id, i.title
"""

USER_RATING_SUMMARY = _with(CURRENT_TABLES) + """
SELECT user_id, count(*) AS reviews, count(rating) AS ratings, avg(rating) AS mean_rating,
       sum(CASE WHEN liked THEN 1 ELSE 0 END) AS liked, count(DISTINCT item_id) AS titles
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""

RATING_HISTOGRAM = _with(CURRENT_TABLES) + """
SELECT rating, count(*) AS count, count(*) / (SELECT count(*) FROM ratings) AS share FROM ratings GROUP BY rating
"""

RATING_SCALE = _with(CURRENT_TABLES) + """
SELECT min(rating) AS min_rating, max(rating) AS max_rating, count(rating) AS rated FROM ratings
"""

TAG_VOCABULARY = _with(CURRENT_TABLES, """
item_tags AS (SELECT DISTINCT item_id, unnest(tags) AS tag FROM items)""") + """
SELECT tag, CAST(row_number() OVER (ORDER BY tag) - 1 AS INT) AS tag_index, count(*) AS items
FROM item_tags GROUP BY tag
"""

ITEM_GENRE_TEXT = _with(CURRENT_TABLES) + "SELECT item_id, array_to_string(tags, ' ') AS genres_text FROM items"

TAG_COOCCURRENCE = _with(CURRENT_TABLES, """
item_tags AS (SELECT DISTINCT item_id, unnest(tags) AS tag FROM items),
carriers AS (SELECT tag, count(*) AS n FROM item_tags GROUP BY tag)""") + """
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS items, count(*) / max(c.n) AS share
FROM item_tags a JOIN item_tags b ON a.item_id = b.item_id AND a.tag < b.tag JOIN carriers c ON c.tag = a.tag
GROUP BY a.tag, b.tag
"""

TAG_POPULARITY = _with(CURRENT_TABLES, """
item_tags AS (SELECT DISTINCT item_id, unnest(tags) AS tag FROM items),
carriers AS (SELECT tag, count(*) AS items FROM item_tags GROUP BY tag),
rated AS (SELECT t.tag, count(r.rating) AS ratings, avg(r.rating) AS mean_rating
          FROM item_tags t JOIN ratings r ON r.item_id = t.item_id AND r.rating IS NOT NULL GROUP BY t.tag)""") + """
SELECT c.tag, c.items, coalesce(r.ratings, 0) AS ratings, r.mean_rating FROM carriers c LEFT JOIN rated r USING (tag)
"""

MOST_REVIEWED_ITEMS = _with(CURRENT_TABLES, """
summary AS (SELECT item_id, count(*) AS reviews FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id)""") + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY s.reviews DESC, s.item_id) AS INT) AS rank, s.item_id, i.title, s.reviews
  FROM summary s LEFT JOIN items i USING (item_id)) WHERE rank <= 20
"""

TOP_RATED_ITEMS_PER_TAG = _with(CURRENT_TABLES, """
summary AS (SELECT item_id, count(rating) AS ratings, avg(rating) AS mean_rating
            FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id),
item_tags AS (SELECT DISTINCT item_id, title, unnest(tags) AS tag FROM items)""") + """
SELECT * FROM (
  SELECT t.tag, CAST(row_number() OVER (PARTITION BY t.tag ORDER BY round(s.mean_rating, 9) DESC, s.ratings DESC,
         t.item_id) AS INT) AS rank, t.item_id, t.title, s.mean_rating, s.ratings
  FROM item_tags t JOIN summary s USING (item_id) WHERE s.ratings >= 5) WHERE rank <= 10
"""

DISTINCT_KEY_COUNTS = _with(CURRENT_TABLES) + """
SELECT 'titles' AS measure, count(DISTINCT uid) AS value FROM animes
UNION ALL SELECT 'members', count(DISTINCT profile) FROM profiles
UNION ALL SELECT 'reviews', count(DISTINCT uid) FROM reviews
UNION ALL SELECT 'reviewed_titles', count(DISTINCT anime_uid) FROM reviews
UNION ALL SELECT 'reviewers', count(DISTINCT profile) FROM reviews
UNION ALL SELECT 'rated_pairs', count(*) FROM (SELECT DISTINCT profile, anime_uid FROM latest_reviews
                                               WHERE profile IS NOT NULL AND anime_uid IS NOT NULL)
UNION ALL SELECT 'animes_rows', count(*) FROM animes
UNION ALL SELECT 'profiles_rows', count(*) FROM profiles
UNION ALL SELECT 'reviews_rows', count(*) FROM reviews
"""


def _daily(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(crawled_at AS DATE) AS day, count(*) AS fetches, count(DISTINCT {key}) AS keys,
       sum(CASE WHEN crawled_at > first_at THEN 1 ELSE 0 END) AS refetches
FROM (SELECT {key}, crawled_at, min(crawled_at) OVER (PARTITION BY {key}) AS first_at FROM {table})
GROUP BY CAST(crawled_at AS DATE)"""


DAILY_FETCH_COUNTS = " UNION ALL ".join(
    [_daily("animes", "uid"), _daily("profiles", "profile"), _daily("reviews", "uid")]
)

VALIDATE_REVIEWS = _with(CURRENT_TABLES, r"""
checked AS (
  SELECT r.uid AS review_id,
         r.profile IS NULL OR regexp_full_match(r.profile, '\s*') AS no_user,
         r.anime_uid IS NULL AS no_item,
         r.score IS NULL OR isnan(r.score) AS no_score,
         r.score IS NOT NULL AND NOT isnan(r.score) AND NOT (r.score = floor(r.score) AND r.score BETWEEN 1 AND 10)
           AS score_range,
         r.anime_uid IS NOT NULL AND r.anime_uid NOT IN (SELECT uid FROM animes) AS unknown_item,
         r.profile IS NOT NULL AND NOT regexp_full_match(r.profile, '\s*')
           AND r.profile NOT IN (SELECT profile FROM profiles) AS unknown_user
  FROM latest_reviews r)""") + """
SELECT review_id, 'no_user' AS reason FROM checked WHERE no_user
UNION ALL SELECT review_id, 'no_item' FROM checked WHERE no_item
UNION ALL SELECT review_id, 'no_score' FROM checked WHERE no_score
UNION ALL SELECT review_id, 'score_range' FROM checked WHERE score_range
UNION ALL SELECT review_id, 'unknown_item' FROM checked WHERE unknown_item
UNION ALL SELECT review_id, 'unknown_user' FROM checked WHERE unknown_user
"""

VALIDATE_ITEMS = _with(CURRENT_TABLES, r"""
a AS (SELECT uid, title, synopsis, genre, synopsis IS NULL OR regexp_full_match(synopsis, '\s*') AS blank FROM latest_animes),
i AS (SELECT item_id, tags FROM items)""") + """
SELECT uid AS item_id, 'no_text' AS reason FROM a WHERE blank
UNION ALL SELECT item_id, 'no_tags' FROM i WHERE len(tags) = 0
UNION ALL SELECT uid, 'shared_text' FROM a x WHERE NOT blank
  AND EXISTS (SELECT 1 FROM a y WHERE y.uid <> x.uid AND y.synopsis = x.synopsis)
UNION ALL SELECT uid, 'shared_title' FROM a x WHERE EXISTS (SELECT 1 FROM a y WHERE y.uid <> x.uid AND y.title = x.title)
"""

USER_FAVORITES = _with(CURRENT_TABLES, r"""
entries AS (SELECT user_id, CAST(generate_subscripts(favorites, 1) AS INT) AS position, unnest(favorites) AS entry
            FROM users),
parsed AS (SELECT user_id, position, regexp_replace(entry, '^\s+|\s+$', '', 'g') AS e FROM entries)""") + """
SELECT p.user_id, p.position,
       CASE WHEN regexp_full_match(p.e, '[+-]?[0-9]+') THEN TRY_CAST(p.e AS BIGINT) END AS item_id,
       coalesce((CASE WHEN regexp_full_match(p.e, '[+-]?[0-9]+') THEN TRY_CAST(p.e AS BIGINT) END)
                IN (SELECT item_id FROM items), false) AS known
FROM parsed p
"""

CO_LIKED_ITEMS = _with(CURRENT_TABLES, """
liked AS (SELECT user_id, item_id FROM best_pairs WHERE liked)""") + """
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS common
FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id HAVING count(*) >= 3
"""

PARSE_SUBSCORES = _with(CURRENT_TABLES) + "SELECT uid AS review_id, " + ", ".join(
    f"CASE WHEN regexp_matches(scores, '''{k}''\\s*:\\s*''') AND regexp_full_match(regexp_extract(scores, "
    f"'''{k}''\\s*:\\s*''([^'']*)''', 1), '[+-]?[0-9]+') THEN TRY_CAST(regexp_extract(scores, "
    f"'''{k}''\\s*:\\s*''([^'']*)''', 1) AS INT) END AS {k.lower()}"
    for k in ("Overall", "Story", "Animation", "Sound", "Character", "Enjoyment")
) + """,
  coalesce(NOT isnan(score) AND CAST(CASE WHEN regexp_matches(scores, '''Overall''\\s*:\\s*''')
    AND regexp_full_match(regexp_extract(scores, '''Overall''\\s*:\\s*''([^'']*)''', 1), '[+-]?[0-9]+')
    THEN TRY_CAST(regexp_extract(scores, '''Overall''\\s*:\\s*''([^'']*)''', 1) AS INT) END AS DOUBLE) = score, false)
    AS overall_matches
FROM latest_reviews
"""

SPLIT_RATINGS = _with(CURRENT_TABLES, BIAS_MODEL) + "SELECT review_id, user_id, item_id, rating, split FROM split"

FIT_RATING_BIASES = _with(CURRENT_TABLES, BIAS_MODEL) + """
SELECT 'mean' AS term, NULL::VARCHAR AS user_id, NULL::BIGINT AS item_id, mean AS bias, n AS ratings FROM g
UNION ALL SELECT 'user', user_id, NULL, b_u, n_u FROM bu
UNION ALL SELECT 'item', NULL, item_id, b_i, n_i FROM bi
"""

SCORE_HOLDOUT = _with(CURRENT_TABLES, BIAS_MODEL) + f"""
SELECT s.review_id, s.user_id, s.item_id, s.rating, {PREDICT} AS predicted,
       bu.user_id IS NOT NULL AS user_known, bi.item_id IS NOT NULL AS item_known
FROM split s LEFT JOIN bu USING (user_id) LEFT JOIN bi ON bi.item_id = s.item_id WHERE s.split = 'test'
"""

HOLDOUT_ERROR = _with(CURRENT_TABLES, BIAS_MODEL, f"""
scored AS (
  SELECT s.rating, {PREDICT} AS predicted, bu.user_id IS NOT NULL AS user_known
  FROM split s LEFT JOIN bu USING (user_id) LEFT JOIN bi ON bi.item_id = s.item_id WHERE s.split = 'test')""") + """
SELECT count(*) AS rows, sqrt(avg((predicted - rating) ^ 2)) AS rmse, avg(abs(predicted - rating)) AS mae,
       sqrt(avg(((SELECT mean FROM g) - rating) ^ 2)) AS rmse_mean_only,
       sum(CASE WHEN user_known THEN 0 ELSE 1 END) / count(*) AS cold_users
FROM scored
"""

PREDICT_RATINGS = _with(CURRENT_TABLES, BIAS_MODEL, r"""
fav AS (SELECT DISTINCT user_id, TRY_CAST(regexp_replace(entry, '^\s+|\s+$', '', 'g') AS BIGINT) AS item_id
        FROM (SELECT user_id, unnest(favorites) AS entry FROM users)
        WHERE regexp_full_match(regexp_replace(entry, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+'))""") + f"""
SELECT f.user_id, f.item_id, {PREDICT} AS predicted, bu.user_id IS NOT NULL AS user_known,
       bi.item_id IS NOT NULL AS item_known
FROM fav f LEFT JOIN bu USING (user_id) LEFT JOIN bi ON bi.item_id = f.item_id WHERE f.item_id IS NOT NULL
"""

PREPARE_TRAINING_SAMPLE = _with(CURRENT_TABLES, """
si AS (SELECT item_id FROM (SELECT item_id, row_number() OVER (ORDER BY md5(CAST(item_id AS VARCHAR) || ':1')) AS r,
                                   count(*) OVER () AS n FROM items) WHERE r <= (2 * n + 5) // 10),
su AS (SELECT user_id FROM (SELECT user_id, row_number() OVER (ORDER BY md5(user_id || ':1')) AS r,
                                   count(*) OVER () AS n FROM users) WHERE r <= (2 * n + 5) // 10)""") + """
SELECT review_id, user_id, item_id, rating, liked FROM ratings
WHERE item_id IN (SELECT item_id FROM si) AND user_id IN (SELECT user_id FROM su)
"""

RANDOM_REQUEST = _with(CURRENT_TABLES) + """
SELECT (SELECT arg_min(user_id, md5(user_id || ':0')) FROM users) AS user_id,
       (SELECT arg_min(item_id, md5(CAST(item_id AS VARCHAR) || ':0')) FROM items) AS seed_id
"""

CLUSTER_MATES = _with(CURRENT_TABLES, """
stand_in AS (SELECT item_id, coalesce(list_min(tags), '') AS cluster FROM items),
sizes AS (SELECT cluster, count(*) AS cluster_size FROM stand_in GROUP BY cluster)""") + """
SELECT a.item_id AS seed_id, b.item_id, a.cluster, s.cluster_size
FROM stand_in a JOIN stand_in b ON a.cluster = b.cluster AND a.item_id <> b.item_id JOIN sizes s ON s.cluster = a.cluster
"""

CLEAN_SYNOPSIS = _with(CURRENT_TABLES, TEXT_STAGE) + "SELECT item_id, cleaned FROM cleaned"
TERM_DOCUMENT_FREQUENCY = _with(CURRENT_TABLES, TEXT_STAGE) + "SELECT term, df, idf FROM dfs"
BUILD_TEXT_WEIGHTS = _with(CURRENT_TABLES, TEXT_STAGE) + "SELECT item_id, term, weight FROM weights"
COSINE_PAIRS = _with(CURRENT_TABLES, TEXT_STAGE) + "SELECT seed_id, item_id, similarity FROM pairs"
SIMILAR_ITEMS = _with(CURRENT_TABLES, TEXT_STAGE) + "SELECT seed_id, rank, item_id, similarity FROM similar_all"
SIMILAR_ITEMS_IN_CLUSTER = _with(CURRENT_TABLES, TEXT_STAGE) + \
    "SELECT seed_id, rank, item_id, similarity FROM similar_in_cluster"


def _recommend(candidates: str, requests: str = "SELECT user_id, item_id AS seed_id FROM best_pairs") -> str:
    return _with(CURRENT_TABLES, BIAS_MODEL, TEXT_STAGE, f"""
requests AS ({requests}),
cands AS (SELECT r.user_id, r.seed_id, c.item_id FROM requests r JOIN ({candidates}) c ON c.seed_id = r.seed_id
          WHERE c.item_id <> r.seed_id),
scored AS (SELECT c.*, {PREDICT} AS predicted FROM cands c LEFT JOIN bu USING (user_id)
           LEFT JOIN bi ON bi.item_id = c.item_id),
ranked AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY user_id, seed_id
                                 ORDER BY round(predicted, 9) DESC, item_id) AS INT) AS rank FROM scored)
           WHERE rank <= 10)""") + """
SELECT r.user_id, r.seed_id, r.rank, r.item_id, r.predicted, b.rating, coalesce(b.liked, false) AS liked,
       i.title, i.tags
FROM ranked r LEFT JOIN best_pairs b ON b.user_id = r.user_id AND b.item_id = r.item_id
LEFT JOIN items i ON i.item_id = r.item_id
"""


CLUSTER_MATE_PAIRS = """SELECT a.item_id AS seed_id, b.item_id FROM stand_in a JOIN stand_in b
  ON a.cluster = b.cluster AND a.item_id <> b.item_id"""

RECOMMEND_CLUSTER_TEXT = _recommend("SELECT seed_id, item_id FROM similar_in_cluster")
RECOMMEND_CLUSTER = _recommend(CLUSTER_MATE_PAIRS)
RECOMMEND_TEXT = _recommend("SELECT seed_id, item_id FROM similar_all")


def _metrics_over(recs_sql: str) -> str:
    """Per-request tp, fp, fn, listed and metrics for a results statement."""
    return f"""
recs AS ({recs_sql}),
liked AS (SELECT user_id, item_id FROM best_pairs WHERE liked),
n_liked AS (SELECT user_id, count(*) AS n FROM liked GROUP BY user_id),
per_req AS (
  SELECT r.user_id, r.seed_id, count(*) AS listed, count(l.item_id) AS tp
  FROM (SELECT DISTINCT user_id, seed_id, item_id FROM recs WHERE rank <= 10) r
  LEFT JOIN liked l ON l.user_id = r.user_id AND l.item_id = r.item_id GROUP BY r.user_id, r.seed_id),
req_counts AS (SELECT p.user_id, p.seed_id, p.tp, p.listed - p.tp AS fp, coalesce(n.n, 0) - p.tp AS fn, p.listed
           FROM per_req p LEFT JOIN n_liked n USING (user_id)),
metrics AS (
  SELECT user_id, seed_id,
         CASE WHEN listed = 0 THEN 0.0 ELSE tp / listed END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM req_counts)"""


_CLUSTER_RECS_CTE = RECOMMEND_CLUSTER.split("\nSELECT r.user_id")[0]


def _metric_statement(select: str) -> str:
    recs_select = "SELECT r.user_id, r.seed_id, r.rank, r.item_id FROM ranked r"
    return _CLUSTER_RECS_CTE + "," + _metrics_over(recs_select).strip() + "\n" + select


CONFUSION_COUNTS = _metric_statement("SELECT user_id, seed_id, tp, fp, fn, listed FROM req_counts")
REQUEST_METRICS = _metric_statement("""SELECT user_id, seed_id, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM metrics""")
MACRO_METRICS = _metric_statement("""SELECT count(*) AS requests, avg(precision) AS precision, avg(recall) AS recall,
  avg(CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END) AS f1
FROM metrics""")

def _profile(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, c.column_name, CAST(d.column_index AS INT) AS position,
       CASE WHEN d.data_type = 'VARCHAR' THEN 'string' WHEN d.data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
            ELSE lower(d.data_type) END AS data_type,
       (SELECT count(*) FROM {table}) AS row_count, c.non_null
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE non_null) c
JOIN duckdb_columns() d ON d.table_name = '{table}' AND d.column_name = c.column_name"""


# Row count, type and non-null count of every column of the raw tables.
PROFILE_RAW_TABLES = " UNION ALL ".join(_profile(t) for t in ("animes", "profiles", "reviews"))

# Reviews whose fetches differ in score or text, with the first and last fetch.
REVIEW_EDITS = r"""
WITH fetches AS (SELECT DISTINCT uid, crawled_at, score, text FROM reviews),
per_review AS (
  SELECT uid, count(DISTINCT crawled_at) AS fetches, count(DISTINCT {'s': score, 't': text}) AS versions,
         list(score ORDER BY crawled_at) AS scores, list(text ORDER BY crawled_at) AS texts,
         min(crawled_at) AS first_at, max(crawled_at) AS last_at
  FROM fetches GROUP BY uid)
SELECT uid AS review_id, fetches,
       CASE WHEN isnan(scores[1]) THEN NULL ELSE scores[1] END AS first_score,
       CASE WHEN isnan(scores[-1]) THEN NULL ELSE scores[-1] END AS last_score,
       first_at, last_at, texts[1] IS DISTINCT FROM texts[-1] AS text_changed
FROM per_review WHERE versions > 1
"""

# Per member with favourites: how many are known titles, rated, and liked.
FAVORITES_RATING_AGREEMENT = _with(CURRENT_TABLES, f"fav AS ({USER_FAVORITES})") + """
SELECT f.user_id, count(DISTINCT f.item_id) AS favorites,
       count(DISTINCT CASE WHEN f.known THEN f.item_id END) AS known,
       count(DISTINCT CASE WHEN b.user_id IS NOT NULL THEN f.item_id END) AS rated,
       count(DISTINCT CASE WHEN b.rating >= 7 THEN f.item_id END) AS liked
FROM fav f LEFT JOIN best_pairs b ON b.user_id = f.user_id AND b.item_id = f.item_id
GROUP BY f.user_id
"""

# Unordered pairs of titles whose synopsis cosine is at least 0.95.
NEAR_DUPLICATE_TITLES = _with(CURRENT_TABLES, TEXT_STAGE) + """
SELECT p.seed_id AS item_a, p.item_id AS item_b, p.similarity, a.title AS title_a, b.title AS title_b
FROM pairs p LEFT JOIN items a ON a.item_id = p.seed_id LEFT JOIN items b ON b.item_id = p.item_id
WHERE p.seed_id < p.item_id AND round(p.similarity, 9) >= 0.95
"""


def _variant_macro(variant: str, recs_statement: str) -> str:
    return _with(CURRENT_TABLES, _metrics_over(f"SELECT * FROM ({recs_statement})")) + f"""
SELECT '{variant}' AS variant, (SELECT count(*) FROM recs) AS result_rows, count(*) AS requests,
       avg(precision) AS precision, avg(recall) AS recall,
       avg(CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END) AS f1
FROM metrics"""


# Mean precision, recall and F1 at 10 of the three recommenders side by side.
COMPARE_VARIANTS = " UNION ALL ".join(
    f"SELECT * FROM ({_variant_macro(v, stmt)})"
    for v, stmt in (("cluster_text", RECOMMEND_CLUSTER_TEXT), ("cluster", RECOMMEND_CLUSTER), ("text", RECOMMEND_TEXT))
)

VARIANT_RECS = (("cluster_text", RECOMMEND_CLUSTER_TEXT), ("cluster", RECOMMEND_CLUSTER), ("text", RECOMMEND_TEXT))


def _per_variant(body) -> str:
    """UNION ALL of one statement per variant, each built by ``body(variant, recs_statement)``."""
    return " UNION ALL ".join(f"SELECT * FROM ({body(v, stmt)})" for v, stmt in VARIANT_RECS)


# Distinct titles each recommender ever lists, as a share of the catalogue, and the largest one-title share.
CATALOG_COVERAGE = _per_variant(lambda v, r: _with(CURRENT_TABLES, f"recs AS (SELECT * FROM ({r}))") + f"""
SELECT '{v}' AS variant, count(DISTINCT item_id) AS items_recommended,
       count(DISTINCT item_id) / (SELECT count(*) FROM items) AS coverage,
       (SELECT max(c) FROM (SELECT count(*) AS c FROM recs GROUP BY item_id)) / count(*) AS top_item_share
FROM recs""")

# Mean rating count of recommended titles against the catalogue mean.
RECOMMENDATION_POPULARITY = _per_variant(lambda v, r: _with(CURRENT_TABLES, f"""
recs AS (SELECT * FROM ({r})),
pop AS (SELECT i.item_id, count(r.rating) AS n FROM items i LEFT JOIN ratings r ON r.item_id = i.item_id
        GROUP BY i.item_id)""") + f"""
SELECT '{v}' AS variant, avg(p.n) AS mean_popularity, (SELECT avg(n) FROM pop) AS catalog_mean,
       CASE WHEN (SELECT avg(n) FROM pop) = 0 THEN NULL ELSE avg(p.n) / (SELECT avg(n) FROM pop) END AS ratio
FROM recs r JOIN pop p ON p.item_id = r.item_id""")

# Mean pairwise synopsis cosine within each list of two or more titles.
INTRA_LIST_SIMILARITY = _per_variant(lambda v, r: _with(CURRENT_TABLES, TEXT_STAGE, f"""
recs AS (SELECT * FROM ({r})),
lists AS (SELECT DISTINCT user_id, seed_id, item_id FROM recs),
big AS (SELECT user_id, seed_id FROM recs GROUP BY user_id, seed_id HAVING count(*) >= 2),
list_pairs AS (SELECT a.user_id, a.seed_id, a.item_id AS ia, b.item_id AS ib FROM lists a JOIN lists b
               ON a.user_id = b.user_id AND a.seed_id = b.seed_id AND a.item_id < b.item_id),
ils AS (SELECT q.user_id, q.seed_id, avg(coalesce(p.similarity, 0.0)) AS ils FROM list_pairs q
        LEFT JOIN pairs p ON p.seed_id = q.ia AND p.item_id = q.ib GROUP BY q.user_id, q.seed_id)""") + f"""
SELECT '{v}' AS variant, count(*) AS requests, avg(ils) AS mean_ils
FROM big JOIN ils ON ils.user_id = big.user_id AND ils.seed_id = big.seed_id""")

# Jaccard overlap of the three recommenders' lists for each request.
VARIANT_OVERLAP = _with(CURRENT_TABLES, "r_all AS (" + " UNION ALL ".join(
    f"SELECT '{v}' AS v, user_id, seed_id, item_id FROM ({stmt})" for v, stmt in VARIANT_RECS) + "),", """
vp AS (SELECT * FROM (VALUES ('cluster', 'cluster_text'), ('cluster', 'text'), ('cluster_text', 'text')) t(va, vb)),
req AS (SELECT DISTINCT user_id, item_id AS seed_id FROM best_pairs),
sizes AS (SELECT v, user_id, seed_id, count(DISTINCT item_id) AS n FROM r_all GROUP BY v, user_id, seed_id),
inter AS (SELECT a.v AS va, b.v AS vb, a.user_id, a.seed_id, count(DISTINCT a.item_id) AS n FROM r_all a JOIN r_all b
          ON a.user_id = b.user_id AND a.seed_id = b.seed_id AND a.item_id = b.item_id AND a.v < b.v
          GROUP BY a.v, b.v, a.user_id, a.seed_id)""") + """
SELECT q.user_id, q.seed_id, vp.va AS variant_a, vp.vb AS variant_b,
       coalesce(i.n, 0) / (coalesce(sa.n, 0) + coalesce(sb.n, 0) - coalesce(i.n, 0)) AS jaccard
FROM req q CROSS JOIN vp
LEFT JOIN sizes sa ON sa.v = vp.va AND sa.user_id = q.user_id AND sa.seed_id = q.seed_id
LEFT JOIN sizes sb ON sb.v = vp.vb AND sb.user_id = q.user_id AND sb.seed_id = q.seed_id
LEFT JOIN inter i ON i.va = vp.va AND i.vb = vp.vb AND i.user_id = q.user_id AND i.seed_id = q.seed_id
WHERE coalesce(sa.n, 0) + coalesce(sb.n, 0) > 0
"""

# Per-request metrics averaged within buckets of member activity.
METRICS_BY_USER_ACTIVITY = _per_variant(lambda v, r: _with(
    CURRENT_TABLES, _metrics_over(f"SELECT * FROM ({r})"),
    "act AS (SELECT user_id, count(*) AS a FROM best_pairs GROUP BY user_id)") + f"""
SELECT '{v}' AS variant,
       CASE WHEN a >= 20 THEN '20+' WHEN a >= 5 THEN '5-19' WHEN a >= 2 THEN '2-4' ELSE '1' END AS bucket,
       count(*) AS requests, avg(precision) AS precision, avg(recall) AS recall,
       avg(CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END) AS f1
FROM metrics JOIN act ON act.user_id = metrics.user_id
GROUP BY ALL""")

# The cluster recommender with each known favourite title of a member as seed.
RECOMMEND_FROM_FAVORITES = _recommend(
    CLUSTER_MATE_PAIRS, f"SELECT DISTINCT user_id, item_id AS seed_id FROM ({USER_FAVORITES}) WHERE known")

# The three recommenders' lists for the one seeded random request.
SHOW_RANDOM_REQUEST = " UNION ALL ".join(
    f"SELECT '{v}' AS variant, rank, item_id, predicted, title FROM "
    f"({_recommend(cands, f'SELECT user_id, seed_id FROM ({RANDOM_REQUEST})')})"
    for v, cands in (("cluster_text", "SELECT seed_id, item_id FROM similar_in_cluster"),
                     ("cluster", CLUSTER_MATE_PAIRS), ("text", "SELECT seed_id, item_id FROM similar_all"))
)

# The 10 best-predicted titles on the shortlists of all titles a member liked.
USER_SIMILAR_ITEMS = _with(CURRENT_TABLES, BIAS_MODEL, TEXT_STAGE, f"""
seeds AS (SELECT b.user_id, b.item_id AS seed_id FROM best_pairs b JOIN items i ON i.item_id = b.item_id WHERE b.liked),
near AS (SELECT s.user_id, a.item_id, count(*) AS seeds FROM seeds s JOIN similar_all a ON a.seed_id = s.seed_id
         WHERE NOT EXISTS (SELECT 1 FROM seeds o WHERE o.user_id = s.user_id AND o.seed_id = a.item_id)
         GROUP BY s.user_id, a.item_id),
scored AS (SELECT n.*, {PREDICT} AS predicted FROM near n LEFT JOIN bu USING (user_id) LEFT JOIN bi ON bi.item_id = n.item_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(predicted, 9) DESC, item_id) AS INT) AS rank
           FROM scored)""") + """
SELECT r.user_id, r.rank, r.item_id, r.predicted, r.seeds, b.rating, i.title, i.tags
FROM ranked r JOIN items i ON i.item_id = r.item_id
LEFT JOIN best_pairs b ON b.user_id = r.user_id AND b.item_id = r.item_id WHERE r.rank <= 10
"""

# Members without a usable rating, each with every title but their favourites, cut to the first 10.
RECOMMEND_COLD_MEMBERS = _with(CURRENT_TABLES, f"""
fav AS (SELECT DISTINCT user_id, item_id FROM ({USER_FAVORITES}) WHERE known),
stand_in AS (SELECT item_id, title, coalesce(list_min(tags), '') AS cluster FROM items),
cold AS (SELECT user_id FROM users WHERE user_id NOT IN (SELECT user_id FROM best_pairs)),
pop AS (SELECT item_id, count(rating) AS popularity FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id),
own AS (SELECT DISTINCT f.user_id, s.cluster FROM fav f JOIN stand_in s USING (item_id)),
cands AS (SELECT c.user_id, s.item_id, s.title, o.cluster IS NOT NULL AS from_favorites, coalesce(p.popularity, 0) AS popularity
          FROM cold c CROSS JOIN stand_in s LEFT JOIN own o ON o.user_id = c.user_id AND o.cluster = s.cluster
          LEFT JOIN pop p ON p.item_id = s.item_id
          WHERE NOT EXISTS (SELECT 1 FROM fav f WHERE f.user_id = c.user_id AND f.item_id = s.item_id))""") + """
SELECT * FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY from_favorites DESC, popularity DESC, item_id) AS INT)
         AS rank, item_id, from_favorites, popularity, title FROM cands) WHERE rank <= 10
"""

ORACLES: dict[str, str] = {
    "profile_raw_tables": PROFILE_RAW_TABLES,
    "review_edits": REVIEW_EDITS,
    "favorites_rating_agreement": FAVORITES_RATING_AGREEMENT,
    "load_items": LOAD_ITEMS,
    "load_users": LOAD_USERS,
    "load_ratings": LOAD_RATINGS,
    "best_rating_per_pair": BEST_RATING_PER_PAIR,
    "item_rating_summary": ITEM_RATING_SUMMARY,
    "user_rating_summary": USER_RATING_SUMMARY,
    "rating_histogram": RATING_HISTOGRAM,
    "rating_scale": RATING_SCALE,
    "tag_vocabulary": TAG_VOCABULARY,
    "item_genre_text": ITEM_GENRE_TEXT,
    "tag_cooccurrence": TAG_COOCCURRENCE,
    "tag_popularity": TAG_POPULARITY,
    "most_reviewed_items": MOST_REVIEWED_ITEMS,
    "top_rated_items_per_tag": TOP_RATED_ITEMS_PER_TAG,
    "distinct_key_counts": DISTINCT_KEY_COUNTS,
    "daily_fetch_counts": DAILY_FETCH_COUNTS,
    "validate_reviews": VALIDATE_REVIEWS,
    "validate_items": VALIDATE_ITEMS,
    "user_favorites": USER_FAVORITES,
    "co_liked_items": CO_LIKED_ITEMS,
    "parse_subscores": PARSE_SUBSCORES,
    "split_ratings": SPLIT_RATINGS,
    "fit_rating_biases": FIT_RATING_BIASES,
    "score_holdout": SCORE_HOLDOUT,
    "holdout_error": HOLDOUT_ERROR,
    "predict_ratings": PREDICT_RATINGS,
    "prepare_training_sample": PREPARE_TRAINING_SAMPLE,
    "random_request": RANDOM_REQUEST,
}
