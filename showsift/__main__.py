from showsift.cli import main

main()
