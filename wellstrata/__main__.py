import sys

from wellstrata.cli import main

sys.exit(main())
