"""Film catalog work over saved search and detail responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from marquee.functions import text as T
from marquee.functions.similarity import token_set_score_udf

SEARCH_SCHEMA = Ty.StructType([
    Ty.StructField("page", Ty.LongType()),
    Ty.StructField("results", Ty.ArrayType(Ty.StructType([
        Ty.StructField("id", Ty.LongType()),
        Ty.StructField("original_title", Ty.StringType()),
        Ty.StructField("title", Ty.StringType()),
        Ty.StructField("release_date", Ty.StringType()),
        Ty.StructField("original_language", Ty.StringType()),
        Ty.StructField("popularity", Ty.DoubleType()),
        Ty.StructField("vote_average", Ty.DoubleType()),
        Ty.StructField("vote_count", Ty.LongType()),
        Ty.StructField("genre_ids", Ty.ArrayType(Ty.LongType())),
    ]))),
])

DETAIL_SCHEMA = Ty.StructType([
    Ty.StructField("id", Ty.LongType()),
    Ty.StructField("original_title", Ty.StringType()),
    Ty.StructField("release_date", Ty.StringType()),
    Ty.StructField("runtime", Ty.LongType()),
    Ty.StructField("genres", Ty.ArrayType(Ty.StructType([
        Ty.StructField("id", Ty.LongType()), Ty.StructField("name", Ty.StringType())]))),
    Ty.StructField("credits", Ty.StructType([
        Ty.StructField("crew", Ty.ArrayType(Ty.StructType([
            Ty.StructField("name", Ty.StringType()), Ty.StructField("job", Ty.StringType())])))])),
])

METADATA_COLUMNS = ("tmdb_id", "original_title", "release_date", "original_language",
                    "popularity", "vote_average", "vote_count")


def is_json_object(c) -> F.Column:
    """True when the text parses as a JSON object (error pages and truncations do not)."""
    return F.json_object_keys(c).isNotNull()


def latest_search_responses(catalog_search: DataFrame) -> DataFrame:
    """Latest response per query title; ties go to the greater response text.

    ``max`` over a (fetched_at, response) struct is a partial aggregate, so a
    title queried many times is reduced before the shuffle.
    """
    latest = catalog_search.groupBy("query_title").agg(
        F.max(F.struct("fetched_at", "response")).alias("r"))
    return latest.select("query_title", F.col("r.response").alias("response"))


def catalog_top_hit(catalog_search: DataFrame) -> DataFrame:
    """First search result per queried title, projected to film metadata columns.

    Null, invalid or empty responses give no row; there is no similarity test.
    """
    parsed = latest_search_responses(catalog_search).withColumn(
        "j", F.when(is_json_object("response"), F.from_json("response", SEARCH_SCHEMA)))
    hit = F.get(F.col("j.results"), 0)
    return (parsed.where(hit.isNotNull())
            .select("query_title",
                    T.title_norm("query_title").alias("title_norm"),
                    hit["id"].alias("tmdb_id"),
                    hit["original_title"].alias("original_title"),
                    T.iso_date(hit["release_date"]).alias("release_date"),
                    hit["original_language"].alias("original_language"),
                    hit["popularity"].alias("popularity"),
                    hit["vote_average"].alias("vote_average"),
                    hit["vote_count"].alias("vote_count"),
                    F.coalesce(hit["genre_ids"], F.array().cast("array<bigint>")).alias("genre_ids")))


def latest_details(catalog_details: DataFrame) -> DataFrame:
    """Latest detail document per catalog id among responses that are JSON objects."""
    valid = catalog_details.where(is_json_object("response"))
    latest = valid.groupBy("tmdb_id").agg(F.max(F.struct("fetched_at", "response")).alias("r"))
    return latest.select("tmdb_id", F.from_json(F.col("r.response"), DETAIL_SCHEMA).alias("d"))


def catalog_detail_merge(top_hits: DataFrame, catalog_details: DataFrame) -> DataFrame:
    """Top hits completed from their detail document, switching per document."""
    details = latest_details(catalog_details)
    joined = top_hits.join(details, "tmdb_id", "left")
    has = F.col("d").isNotNull()
    director = F.get(F.filter(F.col("d.credits.crew"), lambda m: m["job"] == "Director"), 0)["name"]
    runtime = F.col("d.runtime")
    return joined.select(
        "query_title", "tmdb_id",
        F.when(has, F.col("d.original_title")).otherwise(F.col("original_title")).alias("title_orig"),
        F.when(has, T.iso_date(F.col("d.release_date"))).otherwise(F.col("release_date")).alias("release_date"),
        F.when(has & (runtime != 0), runtime).alias("runtime_min"),
        F.when(has, director).alias("director"),
        F.when(has, F.coalesce(F.transform(F.col("d.genres"), lambda g: g["id"]), F.array().cast("array<bigint>")))
        .otherwise(F.col("genre_ids")).alias("genre_ids"),
        has.alias("has_detail"))


def film_metadata_hits(chart_titles: DataFrame, top_hits: DataFrame) -> DataFrame:
    """Top hit per distinct raw chart title, before de-duplication by title_norm."""
    titles = chart_titles.where(F.col("title").isNotNull()).select("title").distinct()
    return titles.join(top_hits, titles.title == top_hits.query_title).select(
        "title", "title_norm", *METADATA_COLUMNS)


def build_film_metadata(chart_csv: DataFrame, catalog_search: DataFrame) -> DataFrame:
    """One metadata row per title_norm: the hit of the raw title that sorts first."""
    hits = film_metadata_hits(chart_csv, catalog_top_hit(catalog_search))
    picked = hits.groupBy("title_norm").agg(
        F.min_by(F.struct(*METADATA_COLUMNS), F.col("title")).alias("m"))
    return picked.select("title_norm", *[F.col(f"m.{c}").alias(c) for c in METADATA_COLUMNS])


def metadata_key_check(top_hits: DataFrame) -> DataFrame:
    """title_norm keys carried by several query titles, with their catalog ids."""
    return (top_hits.groupBy("title_norm")
            .agg(F.count("*").alias("occurrences"),
                 F.sort_array(F.collect_set("tmdb_id")).alias("tmdb_ids"))
            .where(F.col("occurrences") > 1))


def review_catalog_matches(dim_film: DataFrame, catalog_search: DataFrame, min_score: float = 80.0) -> DataFrame:
    """Best catalog entry of each current film among all saved search results for its title.

    The top hit is taken untested when films are enriched, so a remake or a
    namesake can end up on a film. Here every result counts, with the better
    token-set score of its two titles, ``min_score`` at least. Ties go to the
    release nearest to the film's first day in the warehouse, then to the id
    that the film has, then to the lowest id.

    ``verdict`` is confirmed, replace, new (the film has no id yet),
    unsupported (nothing saved fits the id it has) or none.
    """
    first_day = dim_film.groupBy("film_id").agg(F.min("valid_from").alias("first_day"))
    films = (dim_film.where("is_current").select("film_key", "film_id", "tmdb_id", "title_cineguru")
             .join(first_day, "film_id"))
    titles = films.select("title_cineguru", T.title_norm("title_cineguru").alias("title_norm")).distinct()
    results = F.when(is_json_object("response"), F.from_json("response", SEARCH_SCHEMA))["results"]
    found = (catalog_search.select(T.title_norm("query_title").alias("title_norm"), F.explode(results).alias("r"))
             .where(F.col("r.id").isNotNull())
             .select("title_norm", F.col("r.id").alias("id"), F.coalesce("r.title", F.lit("")).alias("title"),
                     F.coalesce("r.original_title", F.lit("")).alias("original"),
                     T.iso_date(F.col("r.release_date")).alias("released")).distinct())
    scored = (titles.join(found, "title_norm")
              .withColumn("score", F.greatest(token_set_score_udf("title_cineguru", "title"),
                                              token_set_score_udf("title_cineguru", "original")))
              .where(F.col("score") >= min_score).select("title_cineguru", "id", "released", "score"))
    days = F.abs(F.date_diff("released", "first_day"))
    order = F.struct(-F.col("score"), days.isNull(), days, ~F.col("id").eqNullSafe(F.col("tmdb_id")), F.col("id"))
    best = films.join(scored, "title_cineguru").groupBy("film_key").agg(
        F.min_by("id", order).alias("best_id"), F.max("score").alias("score"))
    own, other = F.col("tmdb_id"), F.col("best_id")
    verdict = (F.when(own == other, "confirmed").when(own.isNotNull() & other.isNotNull(), "replace")
               .when(other.isNotNull(), "new").when(own.isNotNull(), "unsupported").otherwise("none"))
    return films.join(best, "film_key", "left").select("film_key", "tmdb_id", "best_id", "score", verdict.alias("verdict"))


def chart_with_metadata(cast: DataFrame, metadata: DataFrame) -> DataFrame:
    """Every chart row with metadata on its normalised title, or nulls.

    The metadata side has one row per key; adaptive execution broadcasts it
    when its measured size allows and splits skewed title partitions otherwise.
    """
    left = cast.withColumn("title_norm", T.title_norm("title"))
    return left.join(metadata, "title_norm", "left")


def film_genre_bridge(dim_film: DataFrame, catalog_details: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """Film-genre pairs of catalogued current films; primary is position 0 before unknown ids drop.

    """
    films = dim_film.where(F.col("is_current") & F.col("tmdb_id").isNotNull()).select("film_key", "tmdb_id")
    details = latest_details(catalog_details)
    ids = (films.join(details, "tmdb_id")
           .select("film_key", F.posexplode(F.transform(F.col("d.genres"), lambda g: g["id"])).alias("pos", "gid")))
    genres = dim_genre.select("genre_key", F.col("tmdb_genre_id").alias("gid"))
    return (ids.join(genres, "gid")
            .groupBy("film_key", "genre_key")
            .agg(F.bool_or(F.col("pos") == 0).alias("is_primary")))


def insert_new_pairs(existing: DataFrame | None, pairs: DataFrame):
    """Pairs not yet in the bridge, and the next bridge."""
    if existing is None:
        return pairs, pairs
    new = pairs.join(existing.select("film_key", "genre_key"), ["film_key", "genre_key"], "left_anti")
    return existing.unionByName(new), new


DIM_FILM_COLUMNS = ("film_key", "film_id", "tmdb_id", "title_cineguru", "title_it", "title_orig",
                    "distributor_key", "director", "runtime_min", "release_date", "valid_from",
                    "valid_to", "is_current")


def films_without_id(dim_film: DataFrame) -> DataFrame:
    """Current films that the catalog could complete."""
    return dim_film.where(F.col("is_current") & F.col("tmdb_id").isNull()).select("film_key", "title_cineguru")


def enrichment_plan(dim_film: DataFrame, catalog_search: DataFrame, catalog_details: DataFrame) -> DataFrame:
    """Candidates that will be enriched, with the values to write.

    Candidates are current films without an id. A candidate whose id is already
    on a current film, or on a lower-keyed candidate, is skipped.
    """
    cands = films_without_id(dim_film)
    hits = catalog_top_hit(catalog_search)
    merged = catalog_detail_merge(hits, catalog_details)
    with_hit = cands.join(merged, cands.title_cineguru == merged.query_title).drop("query_title")
    used = dim_film.where(F.col("is_current") & F.col("tmdb_id").isNotNull()).select("tmdb_id").distinct()
    free = with_hit.join(used, "tmdb_id", "left_anti")
    first = free.groupBy("tmdb_id").agg(F.min("film_key").alias("film_key"))
    return free.join(first, ["tmdb_id", "film_key"]).select("film_key", *ENRICHED_COLUMNS, "genre_ids")


ENRICHED_COLUMNS = ("tmdb_id", "title_orig", "director", "runtime_min", "release_date")


def write_enrichment(dim_film: DataFrame, plan: DataFrame) -> DataFrame:
    """The film dimension, all columns kept, with the planned values on the planned films, nulls included."""
    p = plan.select("film_key", F.lit(True).alias("_hit"), *[F.col(c).alias(f"_new_{c}") for c in ENRICHED_COLUMNS])
    return dim_film.join(p, "film_key", "left").select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in ENRICHED_COLUMNS else F.col(c)
        for c in dim_film.columns])


def enrich_film_dimension(dim_film: DataFrame, catalog_search: DataFrame, catalog_details: DataFrame):
    """Next film dimension with catalog values on enriched films, and the enriched rows."""
    plan = enrichment_plan(dim_film, catalog_search, catalog_details)
    return write_enrichment(dim_film, plan), plan
