lower({{stripped: $1}})
