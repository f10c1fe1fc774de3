"""Content-based candidate generation and blending with collaborative filtering candidates.

Candidates far outnumber the likes they are generated from. Operators given the same ``n_tasks`` repartition by user
before exploding any arrays, so candidates are generated, merged and ranked without being shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    floor,
    get,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from reelwise.functions.numeric import quantize
from reelwise.operators import ratings
from reelwise.operators.frames import as_skew_join_lookup, filter_to_catalogue, restrict
from reelwise.operators.ranking import number_rows, top_k
from reelwise.operators.ratings import KEY
from reelwise.operators.similarity import COSINE_DECIMALS
from reelwise.scratch import compact, materialize
from reelwise.session import compute_task_count

LIST_LENGTH = 20
SCORE_DECIMALS = 9
SCORES = ["als_score", "content_score", "hybrid_score"]

# Bounds on candidates per task, and the maximum number of neighbours packed into one row.
MIN_TASK_CANDIDATES = 50_000
MAX_TASK_CANDIDATES = 1_000_000
ROW_NEIGHBOURS = 1024
_PACKED = ["near_ids", "near_similarities"]


@dataclass(frozen=True)
class BlendWeights:
    """Weights of the ALS and content scores in the hybrid score.

    Scores are not normalized: collaborative scores are on the rating scale and content scores are at most 1, so the
    blend mostly reorders the collaborative candidates.
    """

    als_weight: float = 0.6
    content_weight: float = 0.4

    def __post_init__(self):
        if min(self.als_weight, self.content_weight) < 0:
            raise ValueError(f"Weights must not be negative: {self}")

    def score(self) -> Column:
        return self.als_weight * col("als_score") + self.content_weight * col(
            "content_score"
        )


def top_k_per_user(
    candidates: DataFrame, score: Column, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``k`` candidates with their ``rank``, breaking ties by lowest movie id."""
    ranked = top_k(candidates, ["user_id"], [score.desc(), "movie_id"], k)
    return ranked.select(
        "user_id",
        "rank",
        *(name for name in candidates.columns if name not in ("user_id", "rank")),
    )


def rerank(recommendations: DataFrame) -> DataFrame:
    """Rank each user's rows by ``hybrid_score`` without applying a top-k limit."""
    ranked = number_rows(
        recommendations, ["user_id"], [desc("hybrid_score"), "movie_id"], "rank"
    )
    return ranked.withColumn("rank", col("rank").cast("int"))


def estimate_candidate_partitions(
    likes: DataFrame, neighbours: DataFrame, *extra_dfs: DataFrame
) -> int:
    """Estimate the ``n_tasks`` needed for the candidates generated from ``likes`` plus the rows of ``extra_dfs``."""
    like_counts, neighbour_counts = (
        df.groupBy("movie_id").count() for df in (likes, neighbours)
    )
    counts = like_counts.toDF("movie_id", "n_fans").join(neighbour_counts, "movie_id")
    n_candidates = counts.agg(F.sum(col("n_fans") * col("count"))).first()[0] or 0
    n_rows = n_candidates + sum(df.count() for df in extra_dfs)
    return compute_task_count(
        likes.sparkSession, n_rows, MIN_TASK_CANDIDATES, MAX_TASK_CANDIDATES
    )


def repartition_by_user(df: DataFrame, n_tasks: int | None) -> DataFrame:
    """Repartition by user into ``n_tasks`` partitions, if given. Data already partitioned this way is not shuffled."""
    return df if n_tasks is None else df.repartition(n_tasks, "user_id")


def _pack_neighbours(neighbours: DataFrame) -> DataFrame:
    """Collect neighbours into arrays: movie_id, near_ids, near_similarities. Very long lists span multiple rows."""
    row_number = F.row_number().over(
        Window.partitionBy("movie_id").orderBy("similar_movie_id")
    )
    paged = neighbours.withColumn(
        "page", floor((row_number - 1) / ROW_NEIGHBOURS)
    ).groupBy("movie_id", "page")
    packed = paged.agg(
        collect_list(struct("similar_movie_id", "similarity")).alias("near")
    )
    return as_skew_join_lookup(
        packed.select("movie_id", "near.similar_movie_id", "near.similarity").toDF(
            "movie_id", *_PACKED
        )
    )


def _zip_neighbours() -> Column:
    return arrays_zip(*_PACKED)


def content_candidates(
    likes: DataFrame, neighbours: DataFrame, n_tasks: int | None = None
) -> DataFrame:
    """Join each like to the liked movie's neighbours: user_id, liked_movie_id, movie_id, rating, similarity."""
    if n_tasks is None:
        pairs = likes.join(neighbours, "movie_id")
    else:
        packed = repartition_by_user(
            likes.join(_pack_neighbours(neighbours), "movie_id"), n_tasks
        )
        pairs = packed.select(
            *KEY,
            "rating",
            inline(_zip_neighbours()).alias("similar_movie_id", "similarity"),
        )
    return pairs.select(
        "user_id",
        col("movie_id").alias("liked_movie_id"),
        col("similar_movie_id").alias("movie_id"),
        "rating",
        "similarity",
    )


def content_scores(
    likes: DataFrame, neighbours: DataFrame, n_tasks: int | None = None
) -> DataFrame:
    """Aggregate similarity per user and movie: n_sources, content_score (max), weighted_score (rating-weighted mean)."""
    weighted_mean = F.sum(col("rating") * col("similarity")) / F.sum("rating")
    return (
        content_candidates(likes, neighbours, n_tasks)
        .groupBy(KEY)
        .agg(
            count("*").alias("n_sources"),
            F.max("similarity").alias("content_score"),
            weighted_mean.alias("weighted_score"),
        )
    )


def content_proposals(
    likes: DataFrame, neighbours: DataFrame, n_tasks: int | None = None
) -> DataFrame:
    """Return ``content_candidates`` in the schema ``merge_candidates`` expects: user_id, movie_id, content_score."""
    return content_candidates(likes, neighbours, n_tasks).select(
        *KEY, col("similarity").alias("content_score")
    )


def exclude_seen(
    candidates: DataFrame, seen: DataFrame, n_tasks: int | None = None
) -> DataFrame:
    """Remove candidates whose (user_id, movie_id) pair appears in ``seen``.

    With ``n_tasks``, a union and a window replace the anti join, which would reshuffle the partitioned candidates.
    """
    if n_tasks is None:
        return candidates.join(seen.select(KEY), KEY, "left_anti")
    seen_markers = repartition_by_user(seen.select(KEY).dropna(), n_tasks).withColumn(
        "is_seen", lit(True)
    )
    combined = candidates.withColumn("is_seen", lit(False)).unionByName(
        seen_markers, allowMissingColumns=True
    )
    user_window = Window.partitionBy("user_id").orderBy("movie_id", desc("is_seen"))
    running_window = user_window.rowsBetween(Window.unboundedPreceding, 0)
    last_seen = F.max(when(col("is_seen"), col("movie_id"))).over(running_window)
    is_unseen = coalesce(col("movie_id") != col("last_seen"), lit(True))
    return (
        combined.withColumn("last_seen", last_seen)
        .filter(is_unseen)
        .select(candidates.columns)
    )


def merge_candidates(collaborative: DataFrame, content: DataFrame) -> DataFrame:
    """Merge candidates into one row per user and movie with the maximum als_score and content_score, or 0 if missing.

    A union and a single aggregation replace a full outer join and allow duplicate keys on either side.
    """
    combined = collaborative.unionByName(content, allowMissingColumns=True)
    return combined.groupBy(KEY).agg(
        *(coalesce(F.max(name), lit(0.0)).alias(name) for name in SCORES[:2])
    )


def blend(
    collaborative: DataFrame,
    content: DataFrame,
    weights: BlendWeights = BlendWeights(),
    k: int = LIST_LENGTH,
    seen: DataFrame | None = None,
    decimals: int | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Return each user's top ``k`` candidates by hybrid score: user_id, rank, movie_id and the three scores.

    ``seen`` pairs are removed before ranking. With ``decimals``, scores are compared at that precision.
    """
    candidates = merge_candidates(repartition_by_user(collaborative, n_tasks), content)
    if seen is not None:
        candidates = exclude_seen(candidates, seen, n_tasks)
    ranking_score = (
        col("hybrid_score") if decimals is None else quantize("hybrid_score", decimals)
    )
    return top_k_per_user(
        candidates.withColumn("hybrid_score", weights.score()), ranking_score, k
    )


def _with_shortlist(df: DataFrame, shortlists: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark estimates the search's output size from its input, so it would otherwise
    # broadcast shortlists that are far larger than estimated.
    return df.join(shortlists.hint("merge"), "user_id", "left")


def blend_shortlists(
    shortlists: DataFrame,
    likes: DataFrame,
    neighbours: DataFrame,
    weights: BlendWeights = BlendWeights(),
    k: int = LIST_LENGTH,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Run ``blend`` on a model's materialized ``shortlists`` and ``neighbours`` truncated to the top N per movie.

    A user's k-th collaborative score gives a lower bound on their final scores. Beyond the first ``k``, a movie only
    matters if both sources produce it or its content score alone reaches that bound. The latter are found by joining
    likes to neighbours and filtering on the user's bound. For the former, only neighbour ids are shuffled by user,
    and similarities are joined back for the few that are on the shortlist.
    """
    user_shortlists = shortlists.withColumn("n_seen", lit(0))
    if seen is not None:
        seen_in_shortlist = _with_shortlist(seen, shortlists).filter(
            array_contains("movie_ids", col("movie_id"))
        )
        seen_counts = seen_in_shortlist.groupBy("user_id").agg(
            count("*").alias("n_seen")
        )
        user_shortlists = compact(
            shortlists.join(seen_counts.hint("shuffle_hash"), "user_id", "left"),
            "shortlists",
        )
    cutoff_als_score = get(
        "als_scores", (coalesce("n_seen", lit(0)) + k - 1).cast("int")
    )
    lower_bound = coalesce(weights.als_weight * cutoff_als_score, lit(0.0))
    neighbour = struct("similar_movie_id", "similarity")
    neighbour_lists = as_skew_join_lookup(
        neighbours.groupBy("movie_id").agg(collect_list(neighbour).alias("near"))
    )
    qualifying_content = (
        _with_shortlist(
            likes, user_shortlists.select("user_id", lower_bound.alias("floor"))
        )
        .join(neighbour_lists, "movie_id")
        .select("user_id", "floor", inline("near").alias("movie_id", "content_score"))
        .filter(
            weights.content_weight * col("content_score") >= coalesce("floor", lit(0.0))
        )
        .drop("floor")
    )
    likes_with_neighbours = likes.join(
        neighbour_lists.select(
            "movie_id", col("near.similar_movie_id").alias("near_ids")
        ),
        "movie_id",
    )
    position = array_position("movie_ids", col("similar_movie_id")).cast("int")
    shared_candidates = (
        _with_shortlist(likes_with_neighbours, user_shortlists)
        .withColumn(
            "similar_movie_id", explode(array_intersect("near_ids", "movie_ids"))
        )
        .select(
            *KEY, "similar_movie_id", get("als_scores", position - 1).alias("als_score")
        )
        .join(neighbours, ["movie_id", "similar_movie_id"])
        .select("user_id", "similar_movie_id", "als_score", "similarity")
        .toDF(*KEY, *SCORES[:2])
    )
    content = shared_candidates.unionByName(
        qualifying_content, allowMissingColumns=True
    )
    als_candidates = user_shortlists.select(
        "*",
        inline(arrays_zip("movie_ids", "als_scores")).alias("movie_id", "als_score"),
    )
    top_als_candidates = als_candidates.filter(
        weights.als_weight * col("als_score") >= lower_bound
    ).select(*KEY, "als_score")
    return blend(top_als_candidates, content, weights, k, seen)


def recommend_by_content(
    user_ratings: DataFrame, neighbours: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's ``k`` unrated movies most similar to a liked one: user_id, rank, movie_id, content_score."""
    scores = content_scores(ratings.likes(user_ratings), neighbours).select(
        *KEY, "content_score"
    )
    return top_k_per_user(exclude_seen(scores, user_ratings), col("content_score"), k)


def refresh_recommendations(
    served: DataFrame,
    neighbours: DataFrame,
    new_ratings: DataFrame,
    weights: BlendWeights = BlendWeights(),
) -> DataFrame:
    """Return the served table with rows recomputed for the users in ``new_ratings`` and flagged as ``refreshed``."""
    active_users = as_skew_join_lookup(new_ratings.select("user_id").distinct())
    stored = served.select(*KEY, *SCORES)
    likes = ratings.likes(new_ratings)
    n_tasks = estimate_candidate_partitions(likes, neighbours, stored, new_ratings)
    new_candidates = content_proposals(likes, neighbours, n_tasks)
    stale = stored.join(active_users, "user_id", "left_semi")
    refreshed = blend(
        stale,
        new_candidates,
        weights,
        seen=new_ratings,
        decimals=SCORE_DECIMALS,
        n_tasks=n_tasks,
    )
    unchanged = stored.join(active_users, "user_id", "left_anti").withColumn(
        "refreshed", lit(False)
    )
    return unchanged.unionByName(
        refreshed.drop("rank").withColumn("refreshed", lit(True))
    )


def explain(
    recommendations: DataFrame,
    likes: DataFrame,
    neighbours: DataFrame,
    movies: DataFrame,
) -> DataFrame:
    """For each recommendation, count the liked catalogue movies that support it and return the most similar one."""
    recommended_pairs = recommendations.select(KEY)
    relevant_likes = filter_to_catalogue(
        restrict(likes, recommended_pairs, "user_id"), movies
    )
    sort_key = struct(
        (-col("similarity")).alias("distance"), -col("rating"), "liked_movie_id"
    )
    reasons = (
        recommended_pairs.join(
            content_candidates(relevant_likes, neighbours), KEY, "left"
        )
        .groupBy(KEY)
        .agg(count("liked_movie_id").alias("n_reasons"), F.min(sort_key).alias("best"))
        .select(
            *KEY,
            "n_reasons",
            "best.liked_movie_id",
            (-col("best.distance")).alias("similarity"),
        )
    )
    titles = movies.select(
        col("movie_id").alias("liked_movie_id"), col("title").alias("liked_title")
    )
    return reasons.join(titles, "liked_movie_id", "left").select(
        *KEY, "n_reasons", "liked_movie_id", "liked_title", "similarity"
    )


def find_top_audiences(
    neighbours: DataFrame, likes: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` users per movie in ``neighbours``, ranked by total similarity of the neighbours they like.

    A movie's most-liked neighbour may have a third of all likes, so joining it to all its users is avoided. Users
    who like only that neighbour all tie, so only the ``k`` lowest ids among them can qualify; for all other users,
    a single lookup checks whether they like it. Returns movie_id, rank, user_id, n_liked and score.
    """
    user_likes = likes.select("user_id", col("movie_id").alias("similar_movie_id"))
    like_counts = as_skew_join_lookup(
        user_likes.groupBy("similar_movie_id").agg(count("*").alias("n_fans"))
    )
    popularity_window = Window.partitionBy("movie_id").orderBy(
        desc("n_fans"), "similar_movie_id"
    )
    is_top = F.row_number().over(popularity_window) == 1
    flagged_neighbours = materialize(
        neighbours.join(like_counts, "similar_movie_id").withColumn("is_top", is_top)
    )
    top_neighbours = flagged_neighbours.filter("is_top").select(
        "movie_id", "similar_movie_id", "similarity"
    )
    lowest_id_users = as_skew_join_lookup(
        top_k(user_likes, ["similar_movie_id"], ["user_id"], k).drop("rank")
    )
    candidates = (
        flagged_neighbours.filter(~col("is_top"))
        .join(user_likes, "similar_movie_id")
        .select("movie_id", "user_id", "similarity")
        .unionByName(
            top_neighbours.join(lowest_id_users, "similar_movie_id").select(KEY),
            allowMissingColumns=True,
        )
        .groupBy("movie_id", "user_id")
        .agg(
            count("similarity").alias("n_others"),
            coalesce(F.sum("similarity"), lit(0.0)).alias("others"),
        )
    )
    flagged_candidates = candidates.join(top_neighbours, "movie_id").join(
        user_likes.withColumn("likes_top", lit(1)),
        ["user_id", "similar_movie_id"],
        "left",
    )
    likes_top = coalesce("likes_top", lit(0))
    scored = flagged_candidates.withColumns(
        {
            "n_liked": col("n_others") + likes_top,
            "score": quantize(
                col("others") + likes_top * col("similarity"), COSINE_DECIMALS
            ),
        }
    )
    ranked = top_k(scored, ["movie_id"], [desc("score"), "user_id"], k)
    return ranked.select("movie_id", "rank", "user_id", "n_liked", "score")


def _with_links(candidates: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Add ``links`` to each candidate: the same user's candidates that have it as a neighbour, with similarities."""
    candidate_scores = compact(candidates.select(*KEY, "hybrid_score"), "candidates")
    n_tasks = estimate_candidate_partitions(
        candidate_scores, neighbours, candidate_scores
    )
    packed = repartition_by_user(
        candidate_scores.select(KEY).join(_pack_neighbours(neighbours), "movie_id"),
        n_tasks,
    )
    edges = packed.select(
        "user_id",
        col("movie_id").alias("source"),
        inline(_zip_neighbours()).alias("movie_id", "similarity"),
    )
    combined = repartition_by_user(candidate_scores, n_tasks).unionByName(
        edges, allowMissingColumns=True
    )
    is_candidate = isnull("source")
    running_window = (
        Window.partitionBy("user_id")
        .orderBy("movie_id", "source")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        combined.withColumn(
            "last_listed",
            F.max(when(is_candidate, col("movie_id"))).over(running_window),
        )
        .filter(is_candidate | (col("movie_id") == col("last_listed")))
        .groupBy(KEY)
        .agg(
            F.max("hybrid_score").alias("hybrid_score"),
            collect_list(when(~is_candidate, struct("source", "similarity"))).alias(
                "links"
            ),
        )
    )


def _link_similarity(links_col: str, source_col: str) -> Column:
    return array_max(
        F.filter(links_col, lambda link: link["source"] == col(source_col))[
            "similarity"
        ]
    )


def diversify(
    candidates: DataFrame, neighbours: DataFrame, k: int, penalty: float
) -> DataFrame:
    """Greedily select ``k`` movies per user by maximal marginal relevance: hybrid_score - ``penalty`` * redundancy.

    Redundancy is the maximum similarity, in either direction, to an already selected movie (Carbonell and Goldstein,
    1998). Similarities within each list are looked up once, so each iteration is a window with no further shuffle.
    """
    adjusted_score = col("hybrid_score") - penalty * col("redundancy")
    is_unranked = isnull("rank")
    score_window = Window.partitionBy("user_id").orderBy(
        ~is_unranked, quantize(adjusted_score, SCORE_DECIMALS).desc(), "movie_id"
    )
    selected = first(struct("movie_id", "links")).over(
        score_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_selected = col("movie_id") == col("pick.movie_id")
    max_similarity = greatest(
        "redundancy",
        _link_similarity("links", "pick.movie_id"),
        _link_similarity("pick.links", "movie_id"),
    )
    redundancy = when(is_unranked & ~is_selected, max_similarity).otherwise(
        col("redundancy")
    )
    df = _with_links(candidates, neighbours).withColumns(
        {"rank": lit(None).cast("int"), "redundancy": lit(0.0)}
    )
    for rank in range(1, k + 1):
        updates = {
            "rank": coalesce("rank", when(is_selected, rank)),
            "redundancy": redundancy,
        }
        df = df.withColumn("pick", selected).withColumns(updates)
    return df.filter(~is_unranked).select(
        "user_id",
        "rank",
        "movie_id",
        "hybrid_score",
        "redundancy",
        adjusted_score.alias("adjusted_score"),
    )
