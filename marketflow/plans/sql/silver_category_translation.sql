SELECT * FROM s_translation
