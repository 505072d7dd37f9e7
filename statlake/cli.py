"""Command-line entry for the batch jobs, for ``spark-submit`` or ``python -m statlake.cli``.

    ingest <landing> <curated>          landed <Table>.csv files -> curated tables; prints DQ counts
    daily <landing> <curated>           landed files -> curated tables and analytics.team_efficiency
    efficiency <data> <output>          batting/salaries Parquet -> team efficiency (Delta or Parquet)
    efficiency-csv <landing> <output>   landed Batting/Salaries CSV files -> team efficiency
    cost-report <data>                  cost_lines Parquet -> the cost report as text
    cost-report-csv <exports>           cost export CSV files -> the cost report as text

``--delta`` before the job sets the session up for Delta tables.
"""

from __future__ import annotations

import argparse

from statlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="statlake")
    parser.add_argument("--delta", action="store_true")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("ingest")
    p.add_argument("landing")
    p.add_argument("curated")
    p = sub.add_parser("daily")
    p.add_argument("landing")
    p.add_argument("curated")
    p = sub.add_parser("efficiency")
    p.add_argument("data")
    p.add_argument("output")
    p = sub.add_parser("efficiency-csv")
    p.add_argument("landing")
    p.add_argument("output")
    p = sub.add_parser("cost-report")
    p.add_argument("data")
    p = sub.add_parser("cost-report-csv")
    p.add_argument("exports")
    p.add_argument("--rejects", help="where to write lines with an unusable amount")
    args = parser.parse_args(argv)

    spark = build_session(f"statlake-{args.job}", delta=args.delta)
    if args.job == "ingest":
        from statlake.plans import ingest

        ingest.ingest(spark, ingest.landed_csv_tables(spark, args.landing), args.curated).show(truncate=False)
    elif args.job == "daily":
        from statlake.plans import ingest
        from statlake.sources.landing import lines_from_files

        ingest.run_daily(spark, lines_from_files(spark, args.landing), args.curated).show(truncate=False)
    elif args.job == "efficiency":
        from statlake.plans import efficiency

        fmt = efficiency.run_team_efficiency(spark, args.data, args.output)
        written = efficiency.written_efficiency(spark, args.output, fmt)
        print(f"{written.count()} team-years written as {fmt}")
        written.show(10)
    elif args.job == "efficiency-csv":
        from statlake.plans import landing

        print(landing.run_team_efficiency_from_csv(spark, args.landing, args.output))
    elif args.job == "cost-report":
        from statlake.plans import costs

        for row in costs.cost_report_text(spark, args.data).toLocalIterator():
            print(row.line)
    elif args.job == "cost-report-csv":
        from statlake.plans import landing

        for row in landing.cost_report_of_files(spark, args.exports, args.rejects).toLocalIterator():
            print(row.line)


if __name__ == "__main__":
    main()
