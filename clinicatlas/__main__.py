"""Run one job from the command line: ``python -m clinicatlas JOB DATA_DIR``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from clinicatlas import plans, streaming
from clinicatlas.session import build_session
from clinicatlas.sources.stored import publish

JOBS = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}


def _parse_option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _build_parser() -> argparse.ArgumentParser:
    summaries = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    ]
    parser = argparse.ArgumentParser(
        prog="clinicatlas",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of the input tables"
    )
    parser.add_argument(
        "--output-dir", help="where a job that stores tables keeps them"
    )
    parser.add_argument(
        "--result",
        metavar="PATH",
        help="store the returned rows here instead of showing the first",
    )
    parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="an option, such as miles=10",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    options = dict(args.set) | (
        {"output_dir": args.output_dir} if args.output_dir else {}
    )
    unknown_options = sorted(options.keys() - inspect.signature(job).parameters.keys())
    if unknown_options:
        parser.error(f"{args.job} has no option {', '.join(unknown_options)}")

    logging.basicConfig()
    logging.getLogger("clinicatlas").setLevel(logging.INFO)
    result_df = job(build_session(), args.data_dir, **options)
    if args.result:
        publish(result_df, args.result)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
