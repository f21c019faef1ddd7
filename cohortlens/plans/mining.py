"""Pattern mining over the directory: description terms, frequent tag sets, founder networks,
near-duplicate descriptions and an acquisition model.

All of it is DataFrame work: exploded tokens with partial aggregation, equi-joins, an iterative
label propagation whose lineage is cut by reliable checkpoints, MinHash banding with a
self-join on band buckets, and Spark ML for the model.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.minhash import minhash_signature
from cohortlens.functions.text import WHITESPACE
from cohortlens.operators.components import connected_components
from cohortlens.plans.common import acquired_slugs, company_outcomes, prepared
from cohortlens.plans.reference_sql import prepared_cte
from cohortlens.workspace import new_run_dir, stored

# Terms ---------------------------------------------------------------------------------------

TERM_PATTERN = r"\p{L}{3,}"


def raw_terms() -> Column:
    """The distinct runs of 3+ Unicode letters in the pitch and description of a companies row."""
    found = F.concat(
        F.coalesce(F.regexp_extract_all("oneLiner", F.lit(TERM_PATTERN), 0), F.array()),
        F.coalesce(F.regexp_extract_all("longDescription", F.lit(TERM_PATTERN), 0), F.array()),
    )
    return F.array_distinct(found)


def company_terms(companies: DataFrame) -> DataFrame:
    """Distinct (id, term): runs of 3+ Unicode letters, lower-cased, from pitch and description."""
    rows = companies.where(F.col("id").isNotNull())
    terms = rows.select("id", F.explode(raw_terms()).alias("raw"))
    return terms.select("id", F.lower("raw").alias("term")).distinct()


def description_terms_by_outcome(
    spark: SparkSession, tables_dir: str, min_companies: int = 50
) -> DataFrame:
    """Terms used by at least ``min_companies`` ids, with their acquired share and its lift over
    the share among all ids that have a term."""
    companies = prepared(spark, tables_dir, "companies")
    outcomes = company_outcomes(companies)
    flagged = company_terms(companies).join(outcomes, "id")
    # Ids with at least one term, found by a regex match per row rather than a second extraction.
    has_term = F.col("oneLiner").rlike(TERM_PATTERN) | F.col("longDescription").rlike(TERM_PATTERN)
    with_terms = companies.where(F.col("id").isNotNull() & F.coalesce(has_term, F.lit(False)))
    base = (
        with_terms.select("id").distinct().join(outcomes, "id")
        .agg(F.count(F.lit(1)).alias("t"), F.sum(F.col("acquired").cast("int")).alias("a"))
        .first()
    )
    base_rate = (base["a"] or 0) / base["t"] if base["t"] else None
    counts = (
        flagged.groupBy("term")
        .agg(
            F.count(F.lit(1)).alias("n_companies"),
            F.sum(F.col("acquired").cast("int")).cast("bigint").alias("n_acquired"),
        )
        .where(F.col("n_companies") >= min_companies)
        .withColumn("acquired_rate", (F.col("n_acquired") / F.col("n_companies")).cast("double"))
    )
    lift = F.col("acquired_rate") / F.lit(base_rate) if base_rate else F.lit(None).cast("double")
    return counts.withColumn("lift", lift.cast("double"))


# Frequent tag sets ---------------------------------------------------------------------------


def frequent_tag_sets(
    spark: SparkSession, tables_dir: str, min_share: float = 0.02, max_size: int = 3
) -> DataFrame:
    """Tag sets of up to ``max_size`` (at most 3) carried by at least ``min_share`` of the
    acquired companies, found level by level (Apriori): only frequent tags extend to pairs, and
    only frequent pairs extend to triples, so candidates stay few."""
    if not 1 <= max_size <= 3:
        raise ValueError("max_size must be 1, 2 or 3")
    companies = prepared(spark, tables_dir, "companies")
    acquired = company_outcomes(companies).where("acquired").select("id")
    n_acquired = acquired.count()
    min_support = math.ceil(min_share * n_acquired)
    tags = (
        prepared(spark, tables_dir, "tags")
        .where(F.col("id").isNotNull() & F.col("tag").isNotNull())
        .select("id", "tag")
        .distinct()
        .join(acquired, "id", "left_semi")
    )

    def frequent(itemsets: DataFrame, cols: list[str]) -> DataFrame:
        return (
            itemsets.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("support"))
            .where(F.col("support") >= F.lit(max(min_support, 1)))
        )

    f1 = frequent(tags.select("id", F.col("tag").alias("t1")), ["t1"])
    kept = tags.join(f1.select(F.col("t1").alias("tag")), "tag", "left_semi")
    levels = [f1.select(F.array("t1").alias("items"), F.lit(1).alias("size"), "support")]
    if max_size >= 2:
        a = kept.select("id", F.col("tag").alias("t1"))
        b = kept.select(F.col("id").alias("_id2"), F.col("tag").alias("t2"))
        pairs = a.join(b, (F.col("id") == F.col("_id2")) & (F.col("t1") < F.col("t2"))).select(
            "id", "t1", "t2"
        )
        f2 = frequent(pairs, ["t1", "t2"])
        levels.append(f2.select(F.array("t1", "t2").alias("items"), F.lit(2).alias("size"), "support"))
        if max_size >= 3:
            frequent_pairs = pairs.join(f2.select("t1", "t2"), ["t1", "t2"], "left_semi")
            c = kept.select(F.col("id").alias("_id3"), F.col("tag").alias("t3"))
            triples = frequent_pairs.join(
                c, (F.col("id") == F.col("_id3")) & (F.col("t2") < F.col("t3"))
            ).select("id", "t1", "t2", "t3")
            f3 = frequent(triples, ["t1", "t2", "t3"])
            levels.append(
                f3.select(F.array("t1", "t2", "t3").alias("items"), F.lit(3).alias("size"), "support")
            )
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    share = (F.col("support") / F.lit(n_acquired)).cast("double") if n_acquired else F.lit(None)
    return out.select("items", F.col("size").cast("int"), "support", share.alias("share"))


# Founder networks ----------------------------------------------------------------------------


def connected_slugs(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """(slug, component): the smallest slug reachable through shared handles, for distinct
    (hnid, slug) links and all slugs. Each handle ties its slugs to the smallest of them."""
    smallest = links.groupBy("hnid").agg(F.min("slug").alias("first"))
    components = connected_components(links.join(smallest, "hnid"), "first", "slug")
    return nodes.join(components.withColumnRenamed("node", "slug"), "slug", "left").select(
        "slug", F.coalesce("component", "slug").alias("component")
    )


def founder_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per founder-listed slug: its network (smallest slug of the component), the network's
    size and how many of its slugs belong to an acquired company."""
    founders = prepared(spark, tables_dir, "founders").where(F.col("company_slug").isNotNull())
    nodes = founders.select(F.col("company_slug").alias("slug")).distinct()
    links = (
        founders.where(F.col("hnid").isNotNull())
        .select("hnid", F.col("company_slug").alias("slug"))
        .distinct()
    )
    components = connected_slugs(links, nodes)
    acquired = acquired_slugs(prepared(spark, tables_dir, "companies")).withColumn("_a", F.lit(1))
    sizes = (
        components.join(acquired, "slug", "left")
        .groupBy("component")
        .agg(
            F.count(F.lit(1)).alias("component_size"),
            F.count("_a").alias("component_acquired"),
        )
    )
    return components.join(sizes, "component").select(
        "slug", "component", "component_size", "component_acquired"
    )


# Near-duplicate descriptions -----------------------------------------------------------------

_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):X}}}" for c in WHITESPACE) + "]+"

SHINGLE_WORDS = 5
MIN_WORDS = 20
BANDS = 20
ROWS_PER_BAND = 5


def shingle_sets(companies: DataFrame) -> DataFrame:
    """(id, shingles): the distinct 64-bit hashes of 5-word shingles over all rows of an id."""
    words = F.split(F.lower(F.col("longDescription")), _WS_CLASS)
    rows = (
        companies.where(F.col("id").isNotNull() & F.col("longDescription").isNotNull())
        .select("id", F.filter(words, lambda w: w != F.lit("")).alias("w"))
        .where(F.size("w") >= MIN_WORDS)
    )
    shingles = F.transform(
        F.sequence(F.lit(1), F.size("w") - (SHINGLE_WORDS - 1)),
        lambda i: F.xxhash64(F.array_join(F.slice("w", i, SHINGLE_WORDS), " ")),
    )
    return (
        rows.select("id", F.explode(shingles).alias("h"))
        .distinct()
        .groupBy("id")
        .agg(F.array_sort(F.collect_list("h")).alias("shingles"))
    )


def near_duplicate_descriptions(
    spark: SparkSession, tables_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Pairs of ids whose description shingle sets have Jaccard similarity >= ``threshold``.

    Candidates come from locality-sensitive hashing: 20 bands of 5 MinHash values each, so a pair
    at similarity 0.8 shares a band with probability above 0.999 and one at 0.3 below 0.05. Every
    candidate's similarity is then computed exactly from the two shingle sets.
    """
    sets = shingle_sets(prepared(spark, tables_dir, "companies"))
    signed = sets.select("id", minhash_signature(F.col("shingles"), BANDS * ROWS_PER_BAND).alias("sig"))
    bands = signed.select(
        "id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(BANDS - 1)),
                lambda b: F.xxhash64(F.slice("sig", b * ROWS_PER_BAND + 1, ROWS_PER_BAND)),
            )
        ).alias("band", "bucket"),
    )
    a = bands.select(F.col("id").alias("id_a"), "band", "bucket")
    b = bands.select(F.col("id").alias("id_b"), "band", "bucket")
    candidates = (
        a.join(b, ["band", "bucket"]).where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b").distinct()
    )
    sa = sets.select(F.col("id").alias("id_a"), F.col("shingles").alias("sa"))
    sb = sets.select(F.col("id").alias("id_b"), F.col("shingles").alias("sb"))
    scored = candidates.join(sa, "id_a").join(sb, "id_b").select(
        "id_a", "id_b",
        (
            F.size(F.array_intersect("sa", "sb"))
            / (F.size("sa") + F.size("sb") - F.size(F.array_intersect("sa", "sb")))
        ).cast("double").alias("similarity"),
    )
    return scored.where(F.col("similarity") >= F.lit(threshold))


# Acquisition model ---------------------------------------------------------------------------

HOLDOUT_MODULUS = 5

# The most frequent tokens have a feature each; all others share OTHER_FEATURES, by their hash. The
# gradient has a number per feature in use, so this width, not the data size, sets the cost per iteration.
VOCABULARY = 1 << 16
OTHER_FEATURES = 1 << 14
MODEL_ITERATIONS = 50


def limit_vocabulary(links: DataFrame, size: int = VOCABULARY, others: int = OTHER_FEATURES) -> DataFrame:
    """(id, token, rare) with all but the ``size`` most frequent tokens replaced by one of ``others`` names.

    ``rare`` is the token that a name stands for, and null where the token is kept."""
    frequent = links.groupBy("token").count().orderBy(F.desc("count"), "token").limit(size).select("token", F.lit(True).alias("frequent"))
    other = F.concat(F.lit("other="), F.pmod(F.xxhash64("token"), F.lit(others)))
    return links.join(F.broadcast(frequent), "token", "left").select(
        "id", F.when(F.col("frequent"), F.col("token")).otherwise(other).alias("token"), F.when(F.col("frequent").isNull(), F.col("token")).alias("rare")
    )


def with_limited_vocabulary(rows: DataFrame, size: int = VOCABULARY, others: int = OTHER_FEATURES) -> DataFrame:
    """``rows`` (one per id) with the vocabulary of their ``tokens`` lists limited.

    Only the rare tokens are grouped by id again; the lists stay as they are where they have none."""
    limited = limit_vocabulary(rows.select("id", F.explode("tokens").alias("token")), size, others).where("rare IS NOT NULL")
    replaced = stored(limited.groupBy("id").agg(F.collect_set("rare").alias("rare"), F.collect_set("token").alias("names")), "rare-tokens")
    tokens = F.when(F.col("rare").isNull(), F.col("tokens")).otherwise(F.concat(F.array_except("tokens", "rare"), "names"))
    return rows.join(replaced, "id", "left").withColumn("tokens", tokens).drop("rare", "names")


def company_features(spark: SparkSession, tables_dir: str, *left_out: str) -> DataFrame:
    """(id, label, in_holdout, tokens, log_size): one row per non-null company id.

    Tokens are ``trait=value`` strings for batch, team-size band, industries, tags, badges,
    countries, founders' schools and prior employers, and the description terms; status is
    not used, and neither are the traits ``left_out``.
    """
    from cohortlens.plans.outcomes import team_size_band, trait_links

    # A row's terms stay together in a list: they are most of the tokens, and few ids have several rows.
    terms = F.transform(raw_terms(), lambda t: F.concat(F.lit("term="), F.lower(t)))
    companies = prepared(spark, tables_dir, "companies").where(F.col("id").isNotNull())
    base = companies.withColumn("terms", terms).groupBy("id").agg(
        F.max((F.col("status") == F.lit("Acquired")).cast("int")).alias("_acq"),
        F.max("teamSize").alias("team_size"),
        F.collect_set("batch").alias("batches"),
        F.array_distinct(F.flatten(F.collect_set("terms"))).alias("terms"),
    )
    traits = trait_links(spark, tables_dir).where(~F.col("trait").isin("region", *left_out))
    regions = prepared(spark, tables_dir, "regions").where(
        F.col("id").isNotNull() & F.col("country").isNotNull()
    ).select("id", F.lit("country").alias("trait"), F.col("country").alias("value"))
    links = traits.unionByName(regions).select("id", F.concat_ws("=", "trait", "value").alias("token"))
    linked = links.groupBy("id").agg(F.collect_set("token").alias("trait_tokens"))
    tokens = F.concat("terms", F.coalesce("trait_tokens", F.array().cast("array<string>")))
    rows = stored(base.join(linked, "id", "left").select("id", "_acq", "team_size", "batches", tokens.alias("tokens")), "company-tokens")
    return with_limited_vocabulary(rows).select(
        "id",
        F.coalesce(F.col("_acq"), F.lit(0)).cast("int").alias("label"),
        (F.pmod(F.col("id"), F.lit(HOLDOUT_MODULUS)) == 0).alias("in_holdout"),
        F.concat(
            "tokens",
            F.transform("batches", lambda b: F.concat(F.lit("batch="), b)),
            F.array(F.concat(F.lit("size="), F.coalesce(team_size_band(F.col("team_size")), F.lit("unknown")))),
        ).alias("tokens"),
        F.log1p(F.greatest(F.coalesce(F.col("team_size"), F.lit(0.0)), F.lit(0.0))).alias("log_size"),
    )


def acquisition_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a logistic regression on ids outside the holdout (id mod 5 != 0) and score every id
    with its probability of being acquired. The fitted pipeline is saved under the session's
    shared folder."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    features = company_features(spark, tables_dir)
    counted = CountVectorizer(inputCol="tokens", outputCol="counted", binary=True).fit(features.where(~F.col("in_holdout")))
    assembler = VectorAssembler(inputCols=["counted", "log_size"], outputCol="features")
    # Fitting and scoring both read the stored vectors, so each token is looked up only once.
    vectors = stored(assembler.transform(counted.transform(features)).select("id", "label", "in_holdout", "features"), "company-vectors")
    regression = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=MODEL_ITERATIONS, regParam=0.01,
        elasticNetParam=0.0, standardization=False,
    )
    fitted = regression.fit(vectors.where(~F.col("in_holdout")))
    # Scoring uses the saved copy, which carries no training summary (and so no reference to the
    # training data) into the scoring tasks.
    path = f"{new_run_dir(spark, 'acquisition_model')}/model"
    PipelineModel(stages=[counted, assembler, fitted]).write().save(path)
    scored = PipelineModel.load(path).stages[-1].transform(vectors)
    return scored.select(
        "id", "label", "in_holdout",
        vector_to_array("probability")[1].cast("double").alias("p_acquired"),
    )


# Reference SQL (DuckDB, over the raw tables as views).

_C = prepared_cte("companies", "c")

DESCRIPTION_TERMS_BY_OUTCOME_SQL = f"""
WITH {_C},
o AS (SELECT id, bool_or(coalesce(status = 'Acquired', false)) AS acq FROM c
      WHERE id IS NOT NULL GROUP BY id),
raw AS (SELECT id, unnest(list_concat(
          coalesce(regexp_extract_all(oneLiner, '\\p{{L}}{{3,}}'), []),
          coalesce(regexp_extract_all(longDescription, '\\p{{L}}{{3,}}'), []))) AS t
        FROM c WHERE id IS NOT NULL),
tm AS (SELECT DISTINCT id, lower(t) AS term FROM raw),
ft AS (SELECT tm.id, tm.term, o.acq FROM tm JOIN o USING (id)),
base AS (SELECT count(*) AS t, sum(CASE WHEN acq THEN 1 ELSE 0 END) AS a
         FROM (SELECT DISTINCT id, acq FROM ft)),
n AS (SELECT term, count(*) AS n_companies, sum(CASE WHEN acq THEN 1 ELSE 0 END) AS n_acquired
      FROM ft GROUP BY term HAVING count(*) >= 50)
SELECT term, n_companies, n_acquired, n_acquired / n_companies AS acquired_rate,
       (n_acquired / n_companies) / (base.a / base.t) AS lift
FROM n, base
"""

FREQUENT_TAG_SETS_SQL = f"""
WITH {_C}, {prepared_cte("tags", "t")},
a AS (SELECT DISTINCT id FROM c WHERE id IS NOT NULL AND status = 'Acquired'),
na AS (SELECT count(*) AS n FROM a),
ms AS (SELECT CAST(ceil(0.02 * n) AS BIGINT) AS m FROM na),
acq_tags AS (SELECT DISTINCT t.id, t.tag FROM t JOIN a USING (id) WHERE t.tag IS NOT NULL),
s1 AS (SELECT [tag] AS items, 1 AS size, count(*) AS support FROM acq_tags GROUP BY tag),
s2 AS (SELECT [x.tag, y.tag] AS items, 2 AS size, count(*) AS support
       FROM acq_tags x JOIN acq_tags y ON x.id = y.id AND x.tag < y.tag GROUP BY x.tag, y.tag),
s3 AS (SELECT [x.tag, y.tag, z.tag] AS items, 3 AS size, count(*) AS support
       FROM acq_tags x JOIN acq_tags y ON x.id = y.id AND x.tag < y.tag
       JOIN acq_tags z ON z.id = x.id AND y.tag < z.tag GROUP BY x.tag, y.tag, z.tag),
al AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
SELECT items, CAST(size AS INTEGER) AS size, support, support / (SELECT n FROM na) AS share
FROM al WHERE support >= greatest((SELECT m FROM ms), 1)
"""

FOUNDER_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE {prepared_cte("founders", "f")}, {_C},
nodes AS (SELECT DISTINCT company_slug AS slug FROM f WHERE company_slug IS NOT NULL),
l AS (SELECT DISTINCT hnid, company_slug AS slug FROM f
      WHERE hnid IS NOT NULL AND company_slug IS NOT NULL),
reach(slug, other) AS (
  SELECT slug, slug FROM nodes
  UNION
  SELECT r.slug, l2.slug FROM reach r JOIN l l1 ON l1.slug = r.other JOIN l l2 ON l2.hnid = l1.hnid),
comp AS (SELECT slug, min(other) AS component FROM reach GROUP BY slug),
acq AS (SELECT DISTINCT slug FROM c WHERE status = 'Acquired' AND slug IS NOT NULL),
sz AS (SELECT component, count(*) AS component_size, count(acq.slug) AS component_acquired
       FROM comp LEFT JOIN acq USING (slug) GROUP BY component)
SELECT comp.slug, comp.component, sz.component_size, sz.component_acquired
FROM comp JOIN sz USING (component)
"""
