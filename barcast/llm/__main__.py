"""Command-line entry point for corpus jobs: `python -m barcast.llm JOB --data FOLDER`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from barcast.llm import jobs
from barcast.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.chat_training_set,
        jobs.personal_data,
        jobs.benchmark_leaks,
        jobs.url_verdicts,
        jobs.license_scan,
        jobs.embedding_dedup,
        jobs.packed_sequences,
        jobs.sequence_packing,
        jobs.toxicity_scores,
        jobs.token_counts,
        jobs.minhash_dedup,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="barcast.llm",
        description="Prepare a text corpus for training.",
        epilog="\n".join(
            ["jobs:", *(f"  {name}: {job.__doc__}" for name, job in JOBS.items())]
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    args = parser.parse_args(argv)
    result = JOBS[args.job](build_session(args.master), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
