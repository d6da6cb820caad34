"""Decorator-based registration of CLI subcommands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

Handler = Callable[[SparkSession, Namespace], object]


class CommandRegistry:
    """Decorator that registers a subcommand handler with the argparse settings of its options."""

    def __init__(self) -> None:
        self._declared: dict[str, tuple[Handler, dict[str, dict]]] = {}

    def __call__(self, name: str, /, **options: dict) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self._declared[name] = handler, options
            return handler

        return register

    def add_to(self, parser: ArgumentParser) -> ArgumentParser:
        """Add the subcommands to `parser`; the parsed arguments expose the selected `handler`."""
        subparsers = parser.add_subparsers(required=True, metavar="JOB")
        for name, (handler, options) in self._declared.items():
            subparser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            subparser.set_defaults(handler=handler)
            for option, settings in options.items():
                subparser.add_argument(f"--{option.replace('_', '-')}", **settings)
        return parser
