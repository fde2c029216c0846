"""Entry point for ``python -m emberline``. See :mod:`emberline.cli`."""

from emberline.cli import main

if __name__ == "__main__":
    main()
