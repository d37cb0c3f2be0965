"""Entry point for ``python -m offermill`` and for spark-submit."""

from offermill.cli import main

if __name__ == "__main__":
    main()
