"""Ranking jobs: which relevant postings appeared recently in each region, and
how close is each to the exemplar postings.

Order of operations matters and is kept: postings are deduplicated over the
whole log, the IDF is fitted on *all* postings, and only then are postings
filtered (title, recency, state) and scored. Exemplars are looked up among all
postings and are not excluded from the lists.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.titles import classify_title
from jobsift.operators import backfill as BF
from jobsift.operators import boilerplate as BP
from jobsift.operators import features as FT
from jobsift.operators import postings as P
from jobsift.operators import ranking as R
from jobsift.operators import scoring as S
from jobsift.operators import similarity as SIM
from jobsift.operators import terms as TM
from jobsift.plans.common import BOARD_URL, date_param
from jobsift.session import reuse
from jobsift.sources import tables
from jobsift.sources.sinks import replace_dataset


@dataclass
class RankingInputs:
    """The intermediate tables of one ranking run."""

    postings: DataFrame
    counts: DataFrame  # term counts of every posting
    idf: DataFrame
    matches: DataFrame
    as_of: Column

    def features_of(self, subset: DataFrame) -> DataFrame:
        """TF-IDF rows of the postings in ``subset`` (by job_id), IDF over all postings."""
        chosen = self.counts.join(subset.select("job_id").distinct(), "job_id", "left_semi")
        return FT.apply_idf(chosen, self.idf)

    def all_features(self) -> DataFrame:
        return FT.apply_idf(self.counts, self.idf)


def ranking_inputs(sightings: DataFrame, exemplars: DataFrame, as_of=None) -> RankingInputs:
    """Postings, the IDF fitted on all of them, exemplar matches and ``as_of``.

    Every text is split into terms once; the IDF and all scores read those counts.
    TF-IDF rows are built later for the postings a job actually scores.
    """
    postings = reuse(P.dedup_postings(sightings))
    counts = reuse(FT.term_counts(postings))
    idf = FT.fit_idf(counts, FT.posting_count(postings))
    matches = S.confirmed_matches(postings, exemplars)
    return RankingInputs(postings, counts, idf, matches, date_param(as_of, P.latest_valid_date(sightings)))


def ranked_lists(inputs: RankingInputs, horizon_days: int = R.HORIZON_DAYS) -> DataFrame:
    """Ranked region lists: ``region, rank, job_id, title, company, date, city, state, link, score``."""
    candidates = R.ranking_candidates(inputs.postings, inputs.as_of, horizon_days)
    scored_ids = candidates.select("job_id").unionByName(inputs.matches.select("job_id"))
    features = inputs.features_of(scored_ids)
    scores = S.mean_scores(candidates, features, inputs.matches)
    ranked = R.rank_within_regions(candidates.join(scores, "job_id"))
    return ranked.select(*R.RANKED_COLUMNS)


def _inputs(spark: SparkSession, data_dir: str, as_of=None) -> RankingInputs:
    return ranking_inputs(tables.sightings(spark, data_dir), tables.exemplars(spark, data_dir), as_of)


def rank_recent_postings(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Recent relevant postings per region, newest first, scored against the exemplars."""
    return ranked_lists(_inputs(spark, data_dir, as_of))


def top_postings_per_region(spark: SparkSession, data_dir: str, as_of=None, n: int = 20) -> DataFrame:
    return R.top_n(rank_recent_postings(spark, data_dir, as_of), n)


def report_rows(spark: SparkSession, data_dir: str, as_of=None, base_url: str = BOARD_URL) -> DataFrame:
    return R.report_rows(rank_recent_postings(spark, data_dir, as_of), base_url)


def region_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return R.region_counts(rank_recent_postings(spark, data_dir, as_of))


def class_region_matrix(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return R.class_region_matrix(rank_recent_postings(spark, data_dir, as_of))


def score_quantiles_by_region(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return R.score_quantiles(rank_recent_postings(spark, data_dir, as_of))


def exemplar_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posting behind each active exemplar (lowest matching job_id)."""
    postings = P.dedup_postings(tables.sightings(spark, data_dir))
    return S.exemplar_matches(postings, tables.exemplars(spark, data_dir))


def exemplar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return S.exemplar_vectors(inputs.features_of(inputs.matches), inputs.matches)


def exemplar_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return S.pair_scores(inputs.postings, inputs.all_features(), inputs.matches)


def mean_exemplar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return S.mean_scores(inputs.postings, inputs.all_features(), inputs.matches)


def classify_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct sighting title with its title class."""
    titles = tables.sightings(spark, data_dir).select("title").distinct()
    return titles.select("title", classify_title(F.col("title")).alias("title_class"))


def relevant_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    postings = P.dedup_postings(tables.sightings(spark, data_dir))
    return R.relevant(postings).select("job_id", "title", classify_title(F.col("title")).alias("title_class"))


def region_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    postings = P.dedup_postings(tables.sightings(spark, data_dir))
    return R.in_regions(postings).select("job_id", "state", "region")


def recent_postings(spark: SparkSession, data_dir: str, as_of=None, days: int = R.HORIZON_DAYS) -> DataFrame:
    s = tables.sightings(spark, data_dir)
    as_of = date_param(as_of, P.latest_valid_date(s))
    postings = P.dedup_postings(s)
    return R.recent(postings, as_of, days).select(
        "job_id", "date", F.datediff(as_of, F.col("date")).cast("int").alias("age_days")
    )


def company_posting_counts(spark: SparkSession, data_dir: str, as_of=None, days: int = R.HORIZON_DAYS) -> DataFrame:
    """Relevant postings per company and region: all history and first seen recently."""
    s = tables.sightings(spark, data_dir)
    as_of = date_param(as_of, P.latest_valid_date(s))
    pop = R.in_regions(R.relevant(P.postings_without_ids(s)))
    is_recent = F.col("date") >= F.date_sub(as_of, days)
    return pop.groupBy("company", "region").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(F.when(is_recent, F.lit(1))).alias("recent"),
    )


def _candidate_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    inputs = _inputs(spark, data_dir, as_of)
    # Every candidate gets a rank, so the candidates are the ranked postings.
    candidates = R.ranking_candidates(inputs.postings, inputs.as_of)
    return reuse(inputs.features_of(candidates))


def similar_posting_pairs(spark: SparkSession, data_dir: str, as_of=None, threshold: float = 0.9) -> DataFrame:
    """Pairs of ranked (recent relevant) postings with near-identical text, exactly."""
    return SIM.similar_pairs(_candidate_features(spark, data_dir, as_of), threshold)


def shared_sentences(spark: SparkSession, data_dir: str, min_companies: int = 5) -> DataFrame:
    """Sentences that postings of at least ``min_companies`` companies have in common."""
    return BP.shared_sentences(P.dedup_postings(tables.sightings(spark, data_dir)), min_companies)


def rescore_without_boilerplate(
    spark: SparkSession, data_dir: str, as_of=None, min_companies: int = 5, sentences_path: str | None = None
) -> DataFrame:
    """The ranked postings' scores with and without sentences that many companies share.

    The sentences leave all texts, those of the exemplars included, before the features are
    fitted anew. They are written to ``sentences_path`` (by default in the warehouse).
    """
    inputs = _inputs(spark, data_dir, as_of)
    path = sentences_path or f"{spark.conf.get('spark.sql.warehouse.dir')}/jobsift/shared_sentences"
    replace_dataset(BP.shared_sentences(inputs.postings, min_companies), path)
    clean = reuse(BP.without_sentences(inputs.postings, spark.read.parquet(path)))
    counts = reuse(FT.term_counts(clean))
    cleaned = replace(inputs, postings=clean, counts=counts, idf=FT.fit_idf(counts, FT.posting_count(clean)))
    scores = ranked_lists(cleaned).select("job_id", F.col("score").alias("clean_score"))
    ranked = ranked_lists(inputs).select("region", "job_id", "score")
    return ranked.join(scores, "job_id").join(clean.select("job_id", "removed"), "job_id").select("region", "job_id", "score", "clean_score", "removed")


def title_class_terms(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The ``n`` words that set each class of data roles apart, which show the skills it asks for."""
    relevant = R.relevant(P.dedup_postings(tables.sightings(spark, data_dir)))
    texts = FT.with_terms(relevant.select("title", "text")).select(classify_title(F.col("title")).alias("title_class"), "tokens")
    return TM.class_terms(reuse(texts), n)


def company_repost_rates(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Per company, the share of its postings whose text it also used for another posting.

    Companies that repost a lot make their number of openings look larger than it is. All
    history counts. Postings without a company form one group.
    """
    postings = reuse(P.dedup_postings(tables.sightings(spark, data_dir)))
    features, _ = FT.featurize(postings)
    company = F.coalesce(F.concat(F.lit("="), "company"), F.lit(""))
    reposted = SIM.postings_with_partner(features, threshold, postings.select("job_id", company.alias("group")))
    flagged = postings.select("job_id", "company").join(reposted.withColumn("_reposted", F.lit(1)), "job_id", "left")
    return flagged.groupBy("company").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count("_reposted").alias("reposted"),
        (F.count("_reposted") / F.count(F.lit(1))).alias("share"),
    )


def approx_similar_postings(spark: SparkSession, data_dir: str, as_of=None, threshold: float = 0.9) -> DataFrame:
    """Near-identical ranked postings found by sign hashing, verified exactly."""
    return SIM.approx_similar_pairs(_candidate_features(spark, data_dir, as_of), threshold)


def exemplar_neighbors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per active exemplar, the k most similar other postings over all history."""
    inputs = _inputs(spark, data_dir)
    pairs = S.pair_scores(inputs.postings, inputs.all_features(), inputs.matches)
    return SIM.nearest_to_exemplars(pairs, inputs.matches, k)


def ranking_backfill(spark: SparkSession, data_dir: str, start=None, end=None, days: int = 14) -> DataFrame:
    """Ranked lists as published on each day of [start, end] (default: the last
    ``days`` crawl days), each from the sightings dated on or before that day."""
    s = tables.sightings(spark, data_dir)
    end_c = date_param(end, P.latest_valid_date(s))
    start_c = date_param(start, F.date_sub(end_c, days - 1))
    return BF.ranked_history(s, tables.exemplars(spark, data_dir), start_c, end_c)


def ranked_list_changes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How each region's list changed from the day before ``as_of``."""
    s = tables.sightings(spark, data_dir)
    day = date_param(as_of, P.latest_valid_date(s))
    both = reuse(BF.ranked_history(s, tables.exemplars(spark, data_dir), F.date_sub(day, 1), day))
    return R.list_changes(both.where(F.col("as_of") == F.date_sub(day, 1)), both.where(F.col("as_of") == day))


def write_backfill(ranked_days: DataFrame, path: str) -> None:
    """Write each day's lists to its own ``as_of`` partition, replacing it on rerun."""
    from jobsift.sources.sinks import replace_partitions

    replace_partitions(ranked_days, path, ["as_of"])
