import sys

from ledgerrisk.cli import main

sys.exit(main())
