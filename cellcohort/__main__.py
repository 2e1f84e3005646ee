"""Entry point for ``python -m cellcohort``."""

from cellcohort.cli import main

if __name__ == "__main__":
    main()
