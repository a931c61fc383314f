"""Command-line entry point for the corpus queries: ``python -m tillstream.llm query --help``."""

from tillstream import catalog, cli
from tillstream.llm import queries

cli.main(parser=cli.build_parser(catalog.discover_module_queries(queries), jobs={}))
