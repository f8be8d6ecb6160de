import sys

from coursecast.cli import main

sys.exit(main())
