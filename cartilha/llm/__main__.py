"""Command-line interface: `python -m cartilha.llm JOB --data-dir ... --output ...`."""

import argparse
import inspect
from collections.abc import Sequence

from cartilha.llm.decontamination import contamination_report
from cartilha.llm.licenses import license_report
from cartilha.llm.packing import packing_report
from cartilha.llm.quality import quality_report
from cartilha.llm.secret_scan import secret_report
from cartilha.llm.sharding import shard_report
from cartilha.llm.simhash import near_duplicate_report
from cartilha.llm.suffix_dedup import repeat_report
from cartilha.llm.toxicity import toxicity_report
from cartilha.llm.warc import archive_round_trip
from cartilha.session import build_session

JOBS = (
    archive_round_trip,
    contamination_report,
    license_report,
    near_duplicate_report,
    packing_report,
    quality_report,
    repeat_report,
    secret_report,
    shard_report,
    toxicity_report,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on a directory of tables and write its result."""
    jobs = {job.__name__: job for job in JOBS}
    epilog = "\n".join(
        f"  {name}\n      {inspect.getdoc(job)}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="cartilha.llm",
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "--data-dir", required=True, help="folder of the tables to read"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = build_session(f"cartilha {args.job}")
    jobs[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
