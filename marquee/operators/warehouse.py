"""Star-schema maintenance: seeds, film registration, fact loads, history, ledger.

Parquet has no MERGE, so every operator computes the next table (or the rows
to append) as a DataFrame; jobs write it to a new location and never over a
path that is being read. Surrogate keys are deterministic: they follow a
total order of the inputs, never task ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import dates as D
from marquee.functions import text as T
from marquee.operators import chart as CH
from marquee.operators import matching as M
from marquee.operators.common import dense_rank_total, first_by
from marquee.session import ensure_checkpoint_dir

OPEN_END = dt.date(9999, 12, 31)

# Seed rows of the lookup dimensions.
SEED_SOURCES = (
    (1, "Cineguru", "IT", True),
    (2, "Cinetel", "IT", True),
)
# Catalog genre ids with Italian and original names.
SEED_GENRES = (
    ("Azione", "Action", 28),
    ("Avventura", "Adventure", 12),
    ("Animazione", "Animation", 16),
    ("Commedia", "Comedy", 35),
    ("Crimine", "Crime", 80),
    ("Documentario", "Documentary", 99),
    ("Dramma", "Drama", 18),
    ("Famiglia", "Family", 10751),
    ("Fantasy", "Fantasy", 14),
    ("Storia", "History", 36),
    ("Horror", "Horror", 27),
    ("Musica", "Music", 10402),
    ("Mistero", "Mystery", 9648),
    ("Romance", "Romance", 10749),
    ("Fantascienza", "Science Fiction", 878),
    ("Film TV", "TV Movie", 10770),
    ("Thriller", "Thriller", 53),
    ("Guerra", "War", 10752),
    ("Western", "Western", 37),
)
# Distributors of the national market as (name, country, type).
SEED_DISTRIBUTORS = (
    ("Warner Bros. Italia", "IT", "major"),
    ("Universal Pictures Italia", "IT", "major"),
    ("Walt Disney Company Italia", "IT", "major"),
    ("The Walt Disney Company", "US", "major"),
    ("Sony Pictures Italia", "IT", "major"),
    ("Paramount Pictures Italia", "IT", "major"),
    ("01 Distribution", "IT", "major"),
    ("Medusa Film", "IT", "major"),
    ("Vision Distribution", "IT", "major"),
    ("Lucky Red", "IT", "independent"),
    ("BIM Distribuzione", "IT", "independent"),
    ("Notorious RBW", "IT", "independent"),
    ("Academy Two", "IT", "independent"),
    ("M2 Pictures", "IT", "independent"),
    ("Koch Media", "IT", "independent"),
    ("Movies Inspired", "IT", "independent"),
    ("Eagle Pictures", "IT", "independent"),
    ("Adler Entertainment", "IT", "independent"),
    ("Fandango", "IT", "independent"),
    ("Altre Storie", "IT", "independent"),
    ("Officine UBU", "IT", "independent"),
    ("Nexo Digital", "IT", "independent"),
    ("I Wonder Pictures", "IT", "independent"),
    ("Satine Film", "IT", "independent"),
    ("Tucker Film", "IT", "independent"),
    ("Cinefile", "IT", "independent"),
    ("Teodora Film", "IT", "independent"),
    ("Microcinema Distribuzione", "IT", "independent"),
    ("Istituto Luce Cinecittà", "IT", "independent"),
    ("Minerva Pictures", "IT", "independent"),
    ("Valmyn", "IT", "independent"),
    ("True Colours", "IT", "independent"),
    ("Wanted Cinema", "IT", "independent"),
    ("N/D", None, "unknown"),
)


def max_value(df: DataFrame, column: str) -> int:
    """Greatest value of a key column (0 when empty): one scalar from a global aggregate."""
    return int(df.agg(F.coalesce(F.max(column), F.lit(0))).first()[0])


# --- lookup dimensions ----------------------------------------------------------

def seed_lookup_dimensions(spark, dim_source: DataFrame | None, dim_genre: DataFrame,
                           dim_distributor: DataFrame, sources=SEED_SOURCES, genres=SEED_GENRES,
                           distributors=SEED_DISTRIBUTORS):
    """Insert-if-absent of seed rows; returns (report, next source, genre, distributor tables).

    Keys are source_key, tmdb_genre_id and the exact distributor name. The
    first seed row per key is used. A second run inserts nothing.
    """
    src_seed = spark.createDataFrame([(i, k, n, c, a) for i, (k, n, c, a) in enumerate(sources)],
                                     "_i int, source_key bigint, name string, country string, is_active boolean")
    gen_seed = spark.createDataFrame([(i, a, b, g) for i, (a, b, g) in enumerate(genres)],
                                     "_i int, name_it string, name_orig string, tmdb_genre_id bigint")
    dis_seed = spark.createDataFrame([(i, n, c, t) for i, (n, c, t) in enumerate(distributors)],
                                     "_i int, name string, country string, type string")
    if dim_source is None:
        dim_source = spark.createDataFrame([], "source_key bigint, name string, url string, country string, "
                                               "is_active boolean")

    def insert(existing, seed, key, key_col_for_new=None):
        first = first_by(seed, [key], ["_i"]).drop("_i")
        new = first.join(existing.select(key).distinct(), key, "left_anti")
        flagged = first.join(new.select(key).withColumn("inserted", F.lit(True)), key, "left")
        return new, flagged.select(key, F.coalesce("inserted", F.lit(False)).alias("inserted"))

    new_src, rep_src = insert(dim_source, src_seed, "source_key")
    new_gen, rep_gen = insert(dim_genre, gen_seed, "tmdb_genre_id")
    new_dis, rep_dis = insert(dim_distributor, dis_seed, "name")

    def next_keys(existing, new, key_col, order_col):
        start = max_value(existing, key_col)
        ranked = dense_rank_total(new, [order_col], out="_rank")
        return ranked.withColumn(key_col, F.lit(start) + F.col("_rank")).drop("_rank")

    next_source = dim_source.unionByName(new_src.withColumn("url", F.lit(None).cast("string")),
                                         allowMissingColumns=True)
    next_genre = dim_genre.unionByName(next_keys(dim_genre, new_gen, "genre_key", "tmdb_genre_id"),
                                       allowMissingColumns=True)
    next_dist = dim_distributor.unionByName(next_keys(dim_distributor, new_dis, "distributor_key", "name"),
                                            allowMissingColumns=True)
    report = (rep_src.select(F.lit("dim_source").alias("dimension"), F.col("source_key").cast("string").alias("seed_key"), "inserted")
              .unionByName(rep_gen.select(F.lit("dim_genre").alias("dimension"),
                                          F.col("tmdb_genre_id").cast("string").alias("seed_key"), "inserted"))
              .unionByName(rep_dis.select(F.lit("dim_distributor").alias("dimension"),
                                          F.col("name").alias("seed_key"), "inserted")))
    return report, next_source, next_genre, next_dist


# --- film registration ----------------------------------------------------------

def chart_titles_in_order(cast: DataFrame) -> DataFrame:
    """Distinct non-null titles with their first row's order and date."""
    titled = cast.where(F.col("title").isNotNull())
    first = first_by(titled.select("title", "written_at", "file_name", "line_no", "date"),
                     ["title"], ["written_at", "file_name", "line_no"])
    return first


def resolve_existing(cast: DataFrame, dim_film: DataFrame) -> DataFrame:
    """Distinct chart titles (with first-row order and date) resolved against current films.

    Exact lower-case lookup first, then the blocked fuzzy match for the rest.
    The result is persisted because loads use it twice. So are the titles, as
    every step here starts from them and would read the whole chart again.
    """
    titles = chart_titles_in_order(cast).persist()
    exact = M.resolve_films_exact(titles, dim_film)
    missing = exact.where(F.col("film_key").isNull()).select("title")
    fuzzy = M.resolve_films_fuzzy(missing, dim_film)
    keys = (exact.where(F.col("film_key").isNotNull())
            .select("title", "film_key", F.lit("exact").alias("match"), F.lit(None).cast("double").alias("score"))
            .unionByName(fuzzy.select("title", "film_key",
                                      F.when(F.col("film_key").isNotNull(), F.lit("fuzzy")).alias("match"), "score")))
    return titles.join(keys, "title", "left").persist()


def unmatched_titles(cast: DataFrame, dim_film: DataFrame, resolved: DataFrame | None = None) -> DataFrame:
    resolved = resolve_existing(cast, dim_film) if resolved is None else resolved
    return resolved.where(F.col("film_key").isNull()).select("title", "written_at", "file_name", "line_no", "date")


def first_independent_set(spark, nodes: DataFrame, edges: DataFrame, checkpoint_every: int = 8) -> DataFrame:
    """Greedy independent set of a graph in ``ord`` order, computed in rounds; edges go from ``lo`` to ``hi``.

    A node joins when none of its earlier neighbours is in; it drops out when
    one is. Each round decides every node whose earlier neighbours are all
    decided, which gives exactly the sequential greedy result (Blelloch,
    Fineman and Shun, SPAA 2012). Nodes without edges are decided up front;
    only the rest iterate. Rounds are persisted, and every few rounds the
    state is checkpointed to the shared checkpoint folder to cut lineage.
    """
    ensure_checkpoint_dir(spark)
    linked = (edges.select(F.col("lo").alias("ord")).unionByName(edges.select(F.col("hi").alias("ord")))
              .distinct())
    isolated = nodes.select("ord").join(linked, "ord", "left_anti").select("ord", F.lit(True).alias("inset"))
    status = linked.select("ord", F.lit(None).cast("boolean").alias("inset")).checkpoint()
    earlier = edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    previous, rnd, open_nodes = None, 0, 1
    while open_nodes:
        rnd += 1
        info = (earlier.join(status.select(F.col("ord").alias("u"), F.col("inset").alias("u_in")), "u")
                .groupBy("v").agg(F.max(F.col("u_in").cast("int")).alias("any_in"),
                                  F.count_if(F.col("u_in").isNull()).alias("open")))
        step = status.join(info.withColumnRenamed("v", "ord"), "ord", "left")
        new_in = (F.when(F.col("inset").isNotNull(), F.col("inset"))
                  .when(F.col("any_in") == 1, F.lit(False))
                  .when(F.coalesce(F.col("open"), F.lit(0)) == 0, F.lit(True)))
        status = step.select("ord", new_in.alias("inset"))
        status = status.checkpoint() if rnd % checkpoint_every == 0 else status.persist()
        open_nodes = status.where(F.col("inset").isNull()).count()
        if previous is not None:
            previous.unpersist()
        previous = status
    return status.unionByName(isolated)


def register_new_films(cast: DataFrame, dim_film: DataFrame, min_score: float = M.MIN_SCORE,
                       resolved: DataFrame | None = None) -> DataFrame:
    """New films for unmatched chart titles, later titles matching earlier new ones.

    Titles are taken in order of their first row. Each joins the earliest new
    film with the same lower-cased title, else the best new film scoring at
    least ``min_score`` (ties to the earliest), else registers a film. Only the
    first title of a form can do so, as later ones match whatever it matched.
    The films are the lexicographically first independent set of the forms'
    similarity graph, which is solved in rounds.

    Returns one row per unmatched title: the registering title, its film rank
    and key (maximum existing key plus rank) and the registering row's date.
    The small result is checkpointed because loads use it several times.
    """
    spark = cast.sparkSession
    ensure_checkpoint_dir(spark)
    un = unmatched_titles(cast, dim_film, resolved)
    form, low = M.title_form(F.col("title")), F.lower("title")
    nodes = (dense_rank_total(un, ["written_at", "file_name", "line_no", "title"], out="ord")
             .select("ord", "title", "date", F.when(form != "", form).otherwise(low).alias("form"), low.alias("low")).checkpoint())
    firsts = nodes.groupBy("form").agg(F.min("ord").alias("lo"))
    others = firsts.select(F.col("form").alias("other"), F.col("lo").alias("hi"))
    near = (M.similar_pairs(firsts, "form", others, "other", min_score).where("form != other")
            .join(firsts, "form").join(others, "other").checkpoint())
    status = first_independent_set(spark, firsts.select(F.col("lo").alias("ord")), near.where("lo < hi").select("lo", "hi"))
    ranks = dense_rank_total(status.where("inset").select(F.col("ord").alias("lo")), ["lo"], out="film_rank")
    films = (nodes.select(F.col("ord").alias("lo"), F.col("title").alias("new_film_title"), F.col("date").alias("valid_from"),
                          F.col("low").alias("film_low")).join(ranks, "lo"))
    alike = near.select("lo", F.col("other").alias("form"), "score").unionByName(firsts.select("lo", "form", F.lit(100.0).alias("score")))
    # each title joins the best film registered by then; a registering title has only its own
    best = F.struct(F.col("low") != F.col("film_low"), -F.col("score"), F.col("lo"))
    film = F.struct("new_film_title", "film_rank", "valid_from")
    out = (films.join(alike, "lo").join(nodes.select("ord", "title", "form", "low"), "form").where("lo <= ord")
           .groupBy("title").agg(F.min_by(film, best).alias("f")))
    return out.select("title", "f.new_film_title", "f.film_rank", (F.lit(max_value(dim_film, "film_key")) + F.col("f.film_rank")).alias("film_key"),
                      "f.valid_from").checkpoint()


def new_film_rows(registered: DataFrame, created_at=None) -> DataFrame:
    """Dimension rows for registered films: open-ended, current, their own film_id."""
    films = registered.select("film_key", "new_film_title", "valid_from").distinct()
    return films.select(
        "film_key", F.col("film_key").alias("film_id"), F.lit(None).cast("long").alias("tmdb_id"),
        F.col("new_film_title").alias("title_cineguru"), F.col("new_film_title").alias("title_it"),
        F.lit(None).cast("string").alias("title_orig"), F.lit(None).cast("long").alias("distributor_key"),
        F.lit(None).cast("string").alias("director"), F.lit(None).cast("long").alias("runtime_min"),
        F.lit(None).cast("date").alias("release_date"), "valid_from",
        F.lit(OPEN_END).alias("valid_to"), F.lit(True).alias("is_current"),
        (F.lit(created_at) if created_at is not None else F.current_timestamp().cast("timestamp_ntz")).alias("created_at"))


# --- fact loads -----------------------------------------------------------------

FACT_COLUMNS = ("date_key", "film_key", "source_key", "rank", "gross_eur", "admissions", "cinemas",
                "avg_per_cinema_eur", "total_gross_eur")


def source_key_column(source_col: str = "source"):
    name = F.upper(T.strip_ws(source_col))
    blank = F.col(source_col).isNull() | (name == "")
    lookup = F.create_map(*[x for n, k in CH.SOURCE_KEYS for x in (F.lit(n), F.lit(k).cast("long"))])
    return F.when(blank, F.lit(CH.DEFAULT_SOURCE_KEY).cast("long")).otherwise(F.try_element_at(lookup, name))


def resolve_film_keys(cast: DataFrame, dim_film: DataFrame, registered: DataFrame | None = None,
                      resolved: DataFrame | None = None) -> DataFrame:
    """Film key per distinct chart title: exact, then fuzzy, then newly registered."""
    resolved = resolve_existing(cast, dim_film) if resolved is None else resolved
    if registered is None:
        registered = register_new_films(cast, dim_film, resolved=resolved)
    found = resolved.where(F.col("film_key").isNotNull()).select("title", "film_key", "match")
    return found.unionByName(registered.select("title", "film_key", F.lit("new").alias("match")))


def rows_with_keys(cast: DataFrame, keys: DataFrame) -> DataFrame:
    """Chart rows with the keys of their fact and the ``reason`` why they can't be loaded, null if they can."""
    rows = cast.withColumn("source_key", source_key_column()).join(keys.select("title", "film_key"), "title", "left")
    reason = (F.when(F.col("date").isNull(), "date").when(~F.coalesce(F.col("rank").between(1, 10), F.lit(False)), "rank")
              .when(F.col("gross_eur").isNull() | (F.col("gross_eur") < 0), "gross_eur")
              .when(F.col("source_key").isNull(), "source").when(F.col("film_key").isNull(), "title"))
    return rows.withColumn("reason", reason).withColumn("date_key", D.key_from_date("date"))


def load_daily_fact(cast: DataFrame, dim_film: DataFrame, fact: DataFrame, registered: DataFrame | None = None,
                    resolved: DataFrame | None = None):
    """Facts to insert from a cast chart, plus the rows that could not be loaded.

    Rows need a date, a rank of 1 to 10, a non-negative gross and a known
    source. Within the batch the first row per fact key wins (written_at,
    file_name, line_no); keys already stored are skipped, so a second load of
    the same chart inserts nothing. Returns (new facts, rejected rows, keys).
    """
    keys = resolve_film_keys(cast, dim_film, registered, resolved)
    rows = rows_with_keys(cast, keys)
    rejected = rows.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    good = rows.where(F.col("reason").isNull())
    first = first_by(good.select("date_key", "film_key", "source_key", "rank", "gross_eur", "admissions", "cinemas",
                                 "total_gross_eur", "written_at", "file_name", "line_no"),
                     ["date_key", "film_key", "source_key"], ["written_at", "file_name", "line_no"])
    new = (first.join(fact.select("date_key", "film_key", "source_key"), ["date_key", "film_key", "source_key"], "left_anti")
           .withColumn("avg_per_cinema_eur", T.floor_ratio("gross_eur", "cinemas"))
           .select(*FACT_COLUMNS))
    return new, rejected, keys


def load_outcomes(cast: DataFrame, keys: DataFrame, fact: DataFrame) -> DataFrame:
    """What a load makes of every chart row: 'inserted' or 'dropped', with the reason.

    The rules are those of ``load_daily_fact``; a row is also dropped if its
    fact is 'stored' or an earlier row has it ('repeated'). The columns of the
    fact come along.
    """
    key = ["date_key", "film_key", "source_key"]
    rows = rows_with_keys(cast, keys).withColumn("avg_per_cinema_eur", T.floor_ratio("gross_eur", "cinemas"))
    usable = F.col("reason").isNull()
    order = Window.partitionBy(*key, "reason").orderBy("written_at", "file_name", "line_no")
    stored = fact.select(*key, F.lit(True).alias("_stored")).distinct()
    reason = (F.when(~usable, F.col("reason")).when(F.col("_stored"), "stored").when(F.col("_turn") > 1, "repeated"))
    return (rows.where(usable).withColumn("_turn", F.row_number().over(order)).join(stored, key, "left")
            .unionByName(rows.where(~usable), allowMissingColumns=True)
            .withColumn("reason", reason).withColumn("outcome", F.when(F.col("reason").isNull(), "inserted").otherwise("dropped"))
            .select("file_name", "line_no", "date", "reason", "outcome", *FACT_COLUMNS))


# --- cinema backfill -------------------------------------------------------------

def backfill_cinemas(fact: DataFrame, dim_film: DataFrame, cast: DataFrame, min_score: float = M.MIN_SCORE) -> DataFrame:
    """Cinema counts for grid facts lacking one, from the best-matching article row of that date.

    Only grid-source facts with null cinemas are targets. Candidates are the
    date's article (or unlabelled) rows, the last row winning per lower-cased
    title; matching is blocked by date. A best match without a cinema count
    leaves the fact out.
    """
    targets = (fact.where((F.col("source_key") == 2) & F.col("cinemas").isNull())
               .select("date_key", "film_key", "source_key")
               .join(dim_film.select("film_key", F.col("title_cineguru").alias("t_title")), "film_key"))
    src = F.upper(T.strip_ws("source"))
    arts = (cast.where(F.col("date").isNotNull() & F.col("title").isNotNull()
                       & (F.col("source").isNull() | (src == "CINEGURU")))
            .withColumn("date_key", D.key_from_date("date"))
            .withColumn("c_title", F.lower("title")))
    arts = arts.join(targets.select("date_key").distinct(), "date_key", "left_semi")
    last = first_by(arts.select("date_key", "c_title", "cinemas", "gross_eur", "written_at", "file_name", "line_no"),
                    ["date_key", "c_title"], ["written_at", "file_name", "line_no"], descending=True).persist()
    pairs = M.similar_pairs(targets, "t_title", last, "c_title", min_score, block_keys=["date_key"])
    scored = targets.join(pairs, ["date_key", "t_title"]).join(last, ["date_key", "c_title"])
    best = scored.groupBy("date_key", "film_key", "source_key").agg(
        F.min_by(F.struct("cinemas", "gross_eur", "score"), F.struct(-F.col("score"), F.col("c_title"))).alias("b"))
    return (best.where(F.col("b.cinemas").isNotNull())
            .select("date_key", "film_key", "source_key", F.col("b.cinemas").alias("cinemas"),
                    T.floor_ratio(F.col("b.gross_eur"), F.col("b.cinemas")).alias("avg_per_cinema_eur"),
                    F.col("b.score").alias("score")))


def apply_backfill(fact: DataFrame, filled: DataFrame) -> DataFrame:
    """Next fact table: only grid facts with null cinemas take the filled values."""
    f = filled.select("date_key", "film_key", "source_key", F.col("cinemas").alias("_c"),
                      F.col("avg_per_cinema_eur").alias("_a"))
    j = fact.join(f, ["date_key", "film_key", "source_key"], "left")
    hit = F.col("_c").isNotNull() & (F.col("source_key") == 2) & F.col("cinemas").isNull()
    return j.withColumn("cinemas", F.when(hit, F.col("_c")).otherwise(F.col("cinemas"))) \
        .withColumn("avg_per_cinema_eur", F.when(hit, F.col("_a")).otherwise(F.col("avg_per_cinema_eur"))) \
        .drop("_c", "_a")


def films_filled_per_date(filled: DataFrame) -> DataFrame:
    return filled.groupBy("date_key").agg(F.countDistinct("film_key").alias("films_filled"))


# --- history ------------------------------------------------------------------

def scd2_distributor_change(dim_film: DataFrame, changes: DataFrame, dim_distributor: DataFrame):
    """Type-2 distributor history; returns (next dimension, rejected requests with reasons).

    Requests apply per film in (change_date, requested_at) order to the
    then-current version. Because accepted changes move the current start
    forward, a request is accepted exactly when its date is after the current
    version's start and no earlier request of that film has the same date, so
    the whole batch is decided with one window per film.
    """
    reqs = changes.select("film_key", "new_distributor_key", "change_date", "requested_at").distinct()
    current = dim_film.where(F.col("is_current"))
    cur = current.select("film_key", "film_id", F.col("valid_from").alias("cur_from"))
    known = dim_distributor.select(F.col("distributor_key").alias("new_distributor_key")).distinct() \
        .withColumn("_known", F.lit(True))
    r = reqs.join(cur, "film_key", "left").join(known, "new_distributor_key", "left")
    reason = (F.when(F.col("film_id").isNull(), "film not current or unknown")
              .when(F.col("_known").isNull(), "unknown distributor")
              .when(F.col("change_date") <= F.col("cur_from"), "change on or before current start"))
    r = r.withColumn("reason", reason)
    w = Window.partitionBy("film_id", "change_date").orderBy("requested_at", "new_distributor_key")
    ok = r.where(F.col("reason").isNull()).withColumn("_n", F.row_number().over(w))
    dup = ok.where(F.col("_n") > 1).withColumn("reason", F.lit("same change date as an earlier request"))
    accepted = ok.where(F.col("_n") == 1).drop("_n")
    rejected = (r.where(F.col("reason").isNotNull()).unionByName(dup.drop("_n"))
                .select("film_key", "new_distributor_key", "change_date", "requested_at", "reason"))
    # version chain per film: current version, then one per accepted change
    max_key = max_value(dim_film, "film_key")
    numbered = dense_rank_total(accepted, ["film_id", "change_date"], out="_seq")
    new_versions = (numbered.join(current.drop("distributor_key", "valid_from", "valid_to", "is_current", "film_key"),
                                  "film_id")
                    .select((F.lit(max_key) + F.col("_seq")).alias("film_key"), "film_id",
                            F.col("new_distributor_key").alias("distributor_key"),
                            F.col("change_date").alias("valid_from"), *[c for c in dim_film.columns
                                                                        if c not in ("film_key", "film_id", "distributor_key",
                                                                                     "valid_from", "valid_to", "is_current")]))
    touched = accepted.select("film_id").distinct()
    chain_base = current.join(touched, "film_id").select(*[c for c in dim_film.columns if c not in ("valid_to", "is_current")])
    chain = chain_base.unionByName(new_versions)
    wf = Window.partitionBy("film_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(wf)
    chain = chain.withColumn("valid_to", F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_END))) \
        .withColumn("is_current", nxt.isNull())
    untouched = dim_film.join(chain.select("film_key").distinct(), "film_key", "left_anti")
    return untouched.unionByName(chain.select(*dim_film.columns)), rejected


def copy_genres_to_new_versions(bridge: DataFrame, next_dim: DataFrame) -> DataFrame:
    """Film-genre pairs for new versions, copied from another version of the same film."""
    ids = next_dim.select("film_key", "film_id")
    have = bridge.join(ids, "film_key").select("film_id", "genre_key", "is_primary").distinct()
    missing = ids.join(bridge.select("film_key").distinct(), "film_key", "left_anti")
    return missing.join(have, "film_id").select("film_key", "genre_key", "is_primary")


# --- fallback ledger ----------------------------------------------------------------

def fallback_ledger(fallback_log: DataFrame, new_dates: DataFrame, note: str | None = None) -> DataFrame:
    """Next ledger: new fallback dates added once each; logged dates stay as they are."""
    added = (new_dates.select(F.col("date").alias("log_date")).where(F.col("log_date").isNotNull()).distinct()
             .join(fallback_log.select("log_date"), "log_date", "left_anti")
             .select("log_date", F.lit(None).cast("timestamp_ntz").alias("resolved_at"),
                     F.lit(note).cast("string").alias("notes")))
    ledger = fallback_log.select("log_date", "resolved_at", "notes").unionByName(added)
    return ledger.withColumn("pending", F.col("resolved_at").isNull())


def mark_resolved(ledger: DataFrame, dates: DataFrame, resolved_at: dt.datetime) -> DataFrame:
    """Stamp the given pending dates resolved; resolved dates keep their stamp."""
    hit = dates.select(F.col("date").alias("log_date")).distinct().withColumn("_hit", F.lit(True))
    j = ledger.join(hit, "log_date", "left")
    stamp = F.when(F.col("_hit") & F.col("resolved_at").isNull(), F.lit(resolved_at).cast("timestamp_ntz")) \
        .otherwise(F.col("resolved_at"))
    return j.withColumn("resolved_at", stamp).withColumn("pending", F.col("resolved_at").isNull()).drop("_hit")


def pending_dates(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("resolved_at").isNull()).select("log_date").orderBy("log_date")
