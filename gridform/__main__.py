from gridform.cli import main

main()
