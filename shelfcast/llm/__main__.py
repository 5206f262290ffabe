"""Entry point for running the corpus report CLI with `python -m shelfcast.llm`."""

from shelfcast.llm.cli import main

main()
