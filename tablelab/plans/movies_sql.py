"""DuckDB SQL equivalents of the movie queries."""

from tablelab.plans.common_sql import nan_to_null

CURRENT_RATINGS = f"""(
    SELECT user_id, movie_id, rating, rated_at, rating_id FROM {nan_to_null("movie_ratings", "rating")}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating_id DESC) = 1
        AND rating IS NOT NULL
)"""

_CATALOGUE_RATINGS = (
    f"(SELECT * FROM {CURRENT_RATINGS} WHERE movie_id IN (SELECT movie_id FROM movies))"
)

_PAIRS_CTE = """
unit AS (SELECT *, rating / sqrt(sum(rating * rating) OVER (PARTITION BY movie_id)) AS part FROM ratings),
pairs AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS co_raters, sum(a.part * b.part) AS similarity
    FROM unit AS a JOIN unit AS b USING (user_id) WHERE a.movie_id != b.movie_id GROUP BY ALL
)"""

_SIMILARITY_CTE = f"WITH ratings AS {_CATALOGUE_RATINGS}, {_PAIRS_CTE}"

_HOLDOUT_SIMILARITY_CTE = f"""
WITH listed AS {_CATALOGUE_RATINGS},
hidden AS (
    SELECT user_id, movie_id FROM listed WHERE rating >= 4
    QUALIFY count(*) OVER (PARTITION BY user_id) > 1
        AND row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, rating_id DESC) = 1
), ratings AS (SELECT * FROM listed ANTI JOIN hidden USING (user_id, movie_id)), {_PAIRS_CTE}"""

_LIKES = "SELECT user_id AS request, movie_id FROM ratings WHERE rating >= 4"


def recommendations_cte(
    requests_sql: str, top_n: int, similarity_cte: str = _SIMILARITY_CTE
) -> str:
    """Return a WITH clause whose ``answers`` CTE holds the ``top_n`` recommendations per request.

    ``requests_sql`` must select ``request`` and ``movie_id``. Every movie not already in a request is scored.
    """
    return f"""{similarity_cte},
    picks AS (SELECT DISTINCT request, movie_id FROM ({requests_sql}) WHERE movie_id IN (SELECT movie_id FROM movies)),
    candidates AS (
        SELECT request, unnest((SELECT list(movie_id) FROM movies)) AS movie_id
        FROM (SELECT DISTINCT request FROM picks)
    ), scores AS (
        SELECT request, movie_b AS movie_id, sum(similarity) AS total
        FROM picks JOIN pairs ON picks.movie_id = movie_a GROUP BY ALL
    ), answers AS (
        SELECT request, movie_id, coalesce(total, 0) AS score,
            row_number() OVER (PARTITION BY request ORDER BY round(score, 9) DESC, movie_id)::INT AS rank
        FROM candidates ANTI JOIN picks USING (request, movie_id) LEFT JOIN scores USING (request, movie_id)
        QUALIFY rank <= {top_n}
    )"""


REQUEST_RECOMMENDATIONS_CTE = recommendations_cte(
    "SELECT request_id AS request, movie_id FROM liked_movies", 7
)

RECOMMENDATIONS = f"""{REQUEST_RECOMMENDATIONS_CTE}
SELECT request AS request_id, rank, movie_id, title, score FROM answers JOIN movies USING (movie_id)"""

USER_RECOMMENDATIONS = f"""{recommendations_cte(_LIKES, 5)}
SELECT request AS user_id, rank, movie_id, score FROM answers"""

HOLDOUT_RANKS = f"""{recommendations_cte(_LIKES, 5, _HOLDOUT_SIMILARITY_CTE)}
SELECT request AS user_id, movie_id AS hidden_movie_id, coalesce(total, 0) AS score, rank AS hit_rank
FROM (SELECT user_id AS request, movie_id FROM hidden)
LEFT JOIN scores USING (request, movie_id) LEFT JOIN answers USING (request, movie_id)"""

SIMILAR_MOVIES = f"""{recommendations_cte("SELECT movie_id AS request, movie_id FROM movies", 5)}
SELECT request AS movie_id, rank, movie_id AS similar_movie_id, score AS similarity FROM answers"""

MOVIE_SIMILARITIES = f"{_SIMILARITY_CTE} SELECT * FROM pairs WHERE movie_a < movie_b"

RATING_SPARSITY = f"""{_SIMILARITY_CTE},
sizes AS (
    SELECT (SELECT count(DISTINCT user_id) FROM movie_ratings) AS n_users, (SELECT count(*) FROM movies) AS n_movies,
        (SELECT count(*) FROM ratings) AS rated_cells
)
SELECT *, n_users * n_movies AS total_cells, 100 * (1 - rated_cells / nullif(total_cells, 0)) AS sparsity_percent
FROM sizes"""

RATINGS_MATRIX = f"""{_SIMILARITY_CTE},
places AS (
    SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS place FROM ratings GROUP BY movie_id
)
SELECT user_id, count(*) AS n_rated,
    {", ".join(f"max(rating) FILTER (place = {rank}) AS rating_{rank}" for rank in range(1, 6))}
FROM ratings JOIN places USING (movie_id) GROUP BY user_id"""
