"""Individual load and report steps that can be run in isolation for inspection."""
