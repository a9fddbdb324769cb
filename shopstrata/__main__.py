"""Entry point for `python -m shopstrata`."""

from shopstrata.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
