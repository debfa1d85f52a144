-- The list "listed" as text
coalesce(array_to_string([trim(item, ${white_space}) FOR item IN listed IF item <> ''], chr(10)), '')
