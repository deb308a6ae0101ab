(SELECT map(list(code), list(label)) FROM {{code_books}} WHERE field = '$1')[$1]
