from tablewarden.cli import main

raise SystemExit(main())
