from cohortlens.cli import main

main()
