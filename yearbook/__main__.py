from yearbook.cli import main

raise SystemExit(main())
