"""Command line: run one query over a tables folder and write its result as Parquet.

    python -m cohortlens success_traits hdfs:///data/directory hdfs:///out/success_traits

(or ``spark-submit --py-files cohortlens.zip cohortlens/cli.py`` with the same arguments). The
session comes from the environment (``spark-submit`` settings, ``spark-defaults.conf``); queries
that publish topics or stream need ``spark.checkpoint.dir`` set to a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans import forecasts, industries, ingest, links, matching, mining, outcomes, people, quality, sketches, streams, updates
from cohortlens.plans.ingest import file_store, kafka_store

QUERIES: dict[str, Callable[..., DataFrame]] = {
    f.__name__: f
    for f in (
        streams.top_companies,
        streams.top_founders,
        streams.top_founders_by_slug,
        streams.acquired_founder_pairs,
        streams.acquired_group_counts,
        streams.industry_counts_stream,
        streams.topic_archive,
        streams.run_main,
        ingest.ingest_companies,
        ingest.ingest_founders,
        ingest.ingest_industries,
        ingest.ingest_regions,
        ingest.ingest_badges,
        ingest.ingest_tags,
        ingest.ingest_schools,
        ingest.ingest_prior_companies,
        ingest.ingest_all_once,
        ingest.load_csv_directory,
        ingest.json_roundtrip_companies,
        links.company_founders_by_slug,
        links.orphan_founders,
        links.companies_lacking_founders,
        links.orphan_trait_rows,
        links.serial_founders,
        links.founder_repeat_outcomes,
        links.cofounder_pairs,
        links.join_key_agreement,
        links.add_founder_count_column,
        outcomes.batch_cohorts,
        outcomes.country_outcomes,
        outcomes.team_size_by_status,
        outcomes.team_size_band_outcomes,
        outcomes.founder_count_outcomes,
        outcomes.graduation_year_outcomes,
        outcomes.success_traits,
        outcomes.top_success_traits,
        outcomes.success_trait_effects,
        outcomes.success_traits_by_batch,
        outcomes.country_by_batch_shift,
        industries.companies_by_industry,
        industries.companies_by_tag,
        industries.industry_pairs,
        industries.industry_by_region_counts,
        industries.industry_share_by_batch,
        industries.top_companies_per_industry,
        industries.employer_industry_flows,
        people.top_schools_of_acquired_founders,
        people.top_prior_employers,
        people.company_profiles,
        people.founder_profiles,
        quality.data_quality_report,
        quality.duplicate_company_ids,
        quality.company_name_collisions,
        quality.shared_websites,
        quality.dataset_summaries,
        quality.filter_companies_by_expression,
        sketches.approx_top_prior_employers,
        sketches.approx_founders_per_school,
        sketches.approx_distinct_companies_per_tag,
        sketches.approx_team_size_quantiles,
        sketches.approx_distinct_employers,
        mining.description_terms_by_outcome,
        mining.frequent_tag_sets,
        mining.founder_network_components,
        mining.near_duplicate_descriptions,
        mining.acquisition_model,
        matching.similar_companies,
        matching.merged_companies,
        matching.founder_company_links,
        updates.weekly_status_changes,
        updates.refresh_directory,
        updates.company_status_history,
        updates.acquisition_timing,
        updates.live_industry_board,
        forecasts.yearly_company_panel,
        forecasts.predicted_industries,
    )
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortlens", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument("tables_dir", help="folder holding <dataset>.parquet (or .csv with --csv); for load_csv_directory, the manifest")
    parser.add_argument("output", help="Parquet folder to write; it must not exist")
    parser.add_argument("--csv", action="store_true", help="load <dataset>.csv exports (loads only)")
    parser.add_argument("--store", help="folder of a topic store; datasets it holds are not loaded again")
    parser.add_argument("--kafka", metavar="SERVERS", help="keep topics on these Kafka brokers, and only the marks of loads in --store")
    args = parser.parse_args(argv)
    if args.kafka and not args.store:
        parser.error("--kafka needs --store, a folder for the marks of loads")
    query = QUERIES[args.query]
    accepted = inspect.signature(query).parameters
    for option, parameter in (("csv", "fmt"), ("store", "store")):
        if getattr(args, option) and parameter not in accepted:
            parser.error(f"--{option} does not apply to {args.query}")
    spark = SparkSession.builder.appName(f"cohortlens-{args.query}").getOrCreate()
    options = {"fmt": "csv"} if args.csv else {}
    if args.store:
        options["store"] = kafka_store(spark, args.kafka, f"{args.store}/loads") if args.kafka else file_store(spark, args.store)
    query(spark, args.tables_dir, **options).write.mode("error").parquet(args.output)


if __name__ == "__main__":
    main()
