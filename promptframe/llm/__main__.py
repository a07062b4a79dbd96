"""Run a corpus query from the command line."""

from promptframe.cli import main, get_module_queries
from promptframe.llm import queries

if __name__ == "__main__":
    main(queries=get_module_queries(queries))
