"""CLI that exposes each function in `commands` as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardlake import commands
from cardlake.definitions import get_public_functions
from cardlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print a preview of its result, if any."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("cardlake").setLevel(logging.INFO)

    result = options.pop("command")(build_session(), **options)
    if isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        print(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardlake", description=commands.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in get_public_functions(commands).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_kwargs(parameter)
            )
    return parser


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.default is parameter.empty:
        return {"required": True}
    if parameter.annotation is bool:
        return {"action": "store_true"}
    arg_type = int if parameter.annotation is int else str
    return {
        "type": arg_type,
        "default": parameter.default,
        "help": "default: %(default)s",
    }
