import sys

from ratehop.cli import main

sys.exit(main())
