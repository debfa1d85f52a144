-- Unicode white space and U+001C to U+001F
array_to_string([chr(code::INT) FOR code IN range(9, 14) || range(28, 33) || [133, 160, 5760]
    || range(8192, 8203) || [8232, 8233, 8239, 8287, 12288]], '')
