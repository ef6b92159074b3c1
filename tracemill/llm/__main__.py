"""Run one of the training-data jobs over a folder of Parquet tables, and write its result."""

import argparse
import inspect
from collections.abc import Sequence

from tracemill.llm import queries
from tracemill.session import build_session
from tracemill.sources.scratch import scratch_scope

JOBS = {
    "mix": queries.curriculum_mix,
    "search": queries.best_matching_documents,
    "toxicity": queries.toxicity_scores,
    "pieces": queries.sampled_piece_ids,
    "score": queries.language_model_scores,
    "duplicates": queries.near_duplicate_documents,
    "pack": queries.packed_token_ids,
    "urls": queries.url_verdicts,
    "chat": queries.chat_training_texts,
    "fingerprints": queries.document_fingerprints,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tracemill.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="folder of tables such as documents.parquet")
    parser.add_argument(
        "output",
        help="new folder for the Parquet 'result', and for an index or token files in 'kept'",
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    job = JOBS[args.job]
    job_kwargs = (
        {"output_dir": f"{args.output}/kept"}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    with scratch_scope(spark):
        job(spark, args.data_dir, **job_kwargs).write.parquet(f"{args.output}/result")


if __name__ == "__main__":
    main()
