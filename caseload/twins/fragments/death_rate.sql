{{deaths}} / count(*)
