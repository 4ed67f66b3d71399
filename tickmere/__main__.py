from tickmere.cli import main

main()
