from chartlake.cli import main

main()
