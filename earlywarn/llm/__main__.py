"""Run a corpus job on a folder of tables and write its output to the "result" table."""

import argparse
import inspect
from collections.abc import Sequence

from earlywarn.llm import jobs
from earlywarn.session import build_session
from earlywarn.sources.storage import write_table

JOBS = {
    job.__name__: job
    for job in (
        jobs.token_counts,
        jobs.source_mix,
        jobs.near_copies,
        jobs.embedding_neighbours,
        jobs.exact_copies,
        jobs.token_file_index,
        jobs.sentence_piece_ids,
        jobs.web_archive_index,
        jobs.common_line_removal,
        jobs.toxicity_scores,
        jobs.spelling_variants,
        jobs.byte_pair_digests,
        jobs.dataset_manifest,
        jobs.manifest_audit,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="earlywarn.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("data_folder")
        job_parser.add_argument("output_folder")
        if "manifest_folder" in inspect.signature(job).parameters:
            job_parser.add_argument("manifest_folder")
        if "tokenizer_folder" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--tokenizer-folder",
                help="default: the environment variable TOKENIZER_DIR",
            )

    args = parser.parse_args(argv)
    job_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in inspect.signature(args.job).parameters
    }
    result_df = args.job(build_session(args.job.__name__), **job_kwargs)
    write_table(result_df, f"{args.output_folder}/result").show(truncate=40)


if __name__ == "__main__":
    main()
