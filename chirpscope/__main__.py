import sys

from chirpscope.cli import main

sys.exit(main())
