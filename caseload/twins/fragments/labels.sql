(SELECT label FROM {{code_books}} WHERE field = '$1')
