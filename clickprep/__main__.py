from clickprep.cli import main

main()
