from perfdelta.cli import main

main()
